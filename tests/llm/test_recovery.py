"""Verify that results are unchanged by task failures, reordered input rows and lost shuffle output."""

from random import Random

import pytest
from pyspark import TaskContext

from plumbline.llm.mixing import mix_sources, compute_source_rates
from plumbline.llm.sharding import assign_shards
from plumbline.llm.simhash import near_duplicate_groups
from plumbline.llm.substring_dedup import remove_repeated_passages
from plumbline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import documents, random_text
from tests.support import assert_same_rows, simulate_shuffle_loss, to_records

OPERATORS = {
    "mixing": lambda df: mix_sources(df, compute_source_rates(df)),
    "sharding": lambda df: assign_shards(df, ["lang"], 8),
    "near_duplicates": near_duplicate_groups,
    "repeated_passages": remove_repeated_passages,
    "repeated_bytes": remove_repeated_bytes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_recovery_is_deterministic_with_duplicate_documents(spark, name):
    def inject_task_failure(batches):
        context = TaskContext.get()
        for batch in batches:
            yield batch[::-1] if context.attemptNumber() else batch
        if context.partitionId() == 1 and not context.attemptNumber():
            raise OSError("lost")

    rng = Random(11)
    docs_df = documents(
        spark, [random_text(rng, 50)] * 30 + [random_text(rng, 50) for _ in range(60)]
    )
    recovered_df = OPERATORS[name](
        docs_df.mapInArrow(inject_task_failure, docs_df.schema)
    )
    to_records(recovered_df)
    simulate_shuffle_loss(spark)
    assert_same_rows(recovered_df, OPERATORS[name](docs_df))
