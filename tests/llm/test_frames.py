"""Tests for how the shared DataFrame helpers affect the Spark session config."""

from wakeline.llm.frames import store, limit_arrow_batch_size

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_limit_is_only_applied_when_unset(spark, configure):
    configure(MAX_BATCH_BYTES_KEY, "9m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "9m"
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    limit_arrow_batch_size(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "4m"


def test_store_writes_to_shared_dir_and_leaves_shuffle_cleanup_disabled(
    spark, shared_dir
):
    stored_df = store(spark.range(10).selectExpr("id % 3 AS k").distinct())
    assert stored_df.count() == 3 and all(
        str(shared_dir) in file for file in stored_df.inputFiles()
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
