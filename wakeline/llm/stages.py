"""Run a resumable pipeline of corpus stages, keeping only each stage's output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.frames import store
from wakeline.session import SMALL_ARROW_BATCH_CONF, unless_set
from wakeline.sources.scratch import scratch_scope
from wakeline.sources.sinks import read_result
from wakeline.sources.versions import has_complete_version, new_version

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    tables_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run each stage on the stored output of the previous one and return the final output.

    Stages with a complete result in ``output_dir`` are skipped, so use a different directory for
    different input. A stage's intermediate tables are deleted as soon as it ends, even on failure,
    and the session configuration is restored.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        path = f"{output_dir}/{name}"
        if not has_complete_version(spark, path):
            with (
                unless_set(spark, SMALL_ARROW_BATCH_CONF),
                scratch_scope(spark),
                new_version(spark, path) as version_dir,
            ):
                store(stage(spark, docs, tables_dir), version_dir)
        docs = read_result(spark, path)
    return docs
