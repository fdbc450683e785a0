"""Queries on hyperparameter search logs: the table ``cv_scores``."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import search_results
from wakeline.plans.reports import write_ranking, write_winners
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cv_scores")


def _get_candidate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_results.rank_candidates(_scores(spark, tables_dir))


def cv_candidate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the candidates of each search by mean fold score."""
    ranking = write_ranking(
        _scores(spark, tables_dir), new_scratch_path(spark, "searches")
    )
    return ranking.drop("fold_scores")


def cv_top_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten candidates of each search with their hyperparameter values."""
    return search_results.top_candidates(_get_candidate_ranking(spark, tables_dir))


def cv_best_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the best candidate of each search and its margin over the runner-up."""
    best_candidates = write_winners(
        _get_candidate_ranking(spark, tables_dir), new_scratch_path(spark, "searches")
    )
    return best_candidates.drop("all_scores")


def cv_pooled_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the pooled standard deviation of the fold scores for each search."""
    return search_results.pooled_spread(_get_candidate_ranking(spark, tables_dir))


def cv_parameter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate scores by hyperparameter value across all searches."""
    return search_results.setting_effects(_get_candidate_ranking(spark, tables_dir))


def cv_remaining_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the missing or failed fits that each interrupted search still has to run."""
    return search_results.remaining_fits(_scores(spark, tables_dir))
