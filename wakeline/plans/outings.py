"""Split continuous logger records into per-trip tracks for downstream jobs."""

from pyspark.sql import DataFrame

from wakeline.operators.outings import MAX_GAP_HOURS, Colony, Outings
from wakeline.schema import TIME_ORDER
from wakeline.session import run_concurrently
from wakeline.sources.scratch import scratch_scope
from wakeline.sources.sinks import write_by_track, write_table


def cut_outings(
    fixes: DataFrame,
    output_dir: str,
    colony: Colony = Colony(),
    longest_pause_hours: float = MAX_GAP_HOURS,
) -> DataFrame:
    """Write the ``outings`` from a colony and their ``fixes``, with one track per outing.

    Returns the outings. Queries on fixes can use ``output_dir`` as their table directory.
    """
    with scratch_scope(fixes.sparkSession):
        outings = Outings.find(fixes, colony, longest_pause_hours)
        summary_df, _ = run_concurrently(
            fixes.sparkSession,
            lambda: write_table(outings.summary(), f"{output_dir}/outings"),
            lambda: write_by_track(outings.fixes(), f"{output_dir}/fixes", TIME_ORDER),
        )
    return summary_df
