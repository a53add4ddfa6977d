"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and sharding.

Every operator takes DataFrames and returns the input columns plus its own output columns. An output column replaces any
input column of the same name; no other names are reserved. Empty input produces an empty result.
"""
