"""Test grouping across Arrow batches, bounded sampling, and recovery from task failures."""

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

from eventgate.llm.frames import bounded_sample, map_groups, stored
from eventgate.session import session_settings


def test_map_groups_counts_each_complete_group_once_despite_task_retries(spark):
    def count_by_key(batch):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("The executor is lost.")
        return dict(
            zip(
                ("key", "size"),
                np.unique(batch["key"], return_counts=True),
                strict=True,
            )
        )

    keys_df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = stored(
            map_groups(keys_df, ["key"], count_by_key, "key bigint, size bigint")
        )
    assert sorted(result.collect()) == [(key, 2 * key + 1) for key in range(20)]


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    df = spark.range(3000).select(F.least("id", F.lit(2000)).alias("id"))
    sample, repartitioned_sample = (
        {*bounded_sample(df.repartition(n), F.col("id"), 100).collect()} for n in (1, 5)
    )
    assert sample == repartitioned_sample and 50 < len(sample) <= 100
    assert bounded_sample(df, F.col("id"), 5000).count() == 2001
