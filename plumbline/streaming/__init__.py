"""Structured Streaming jobs that incrementally update output tables.

Rows can arrive arbitrarily late and must still be counted, so no stream uses a watermark. Each ``start_*_stream``
function takes streaming DataFrames and returns the running query. Entry points that take
``(spark, data_dir, output_dir=None)`` process all available data in the lender's tables and return the stored result;
when rerun with the same ``output_dir``, they resume from their checkpoint. All writes are idempotent, so replaying a
micro-batch has no effect.
"""
