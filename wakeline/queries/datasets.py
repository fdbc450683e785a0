"""Dataset assembly and preparation queries on the ``stage_lines`` and ``feature_rows`` tables."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.values import finite_or_null, has_position, in_study_area
from wakeline.operators import dataset
from wakeline.operators.lines import line_pieces
from wakeline.operators.maps import aggregate_headings_by_cell
from wakeline.operators.ordered import OrderedGroups
from wakeline.plans import datasets
from wakeline.schema import LABEL, TRACK_KEYS
from wakeline.session import run_concurrently
from wakeline.sources.archive import audit_columns
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.sinks import write_table
from wakeline.sources.tables import read_table


def _read_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_rows")


def dataset_compose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine the archived final files into one labelled dataset, filtered to the study area."""
    lines_df = read_table(spark, tables_dir, "stage_lines")
    return datasets.compose_archive(
        spark, lines_df, new_scratch_path(spark, "composed")
    )


def dataset_column_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the columns present in the archived final files and their completeness."""
    return audit_columns(read_table(spark, tables_dir, "stage_lines"))


def area_cut_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each track's bounding box and how many rows the study area filter removes."""
    return dataset.area_cut_report(_read_feature_rows(spark, tables_dir))


def dataset_track_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the tracks in the study area as polylines, for visual inspection before training."""
    in_area_df = _read_feature_rows(spark, tables_dir).where(
        in_study_area() & has_position()
    )
    sanitised_df = in_area_df.withColumns(
        {name: finite_or_null(name) for name in ("time_travel", LABEL)}
    )
    tracks = OrderedGroups.of(sanitised_df, TRACK_KEYS, ["row_id"])
    return line_pieces(tracks, "time_travel", shade=LABEL).drop(*TRACK_KEYS)


def heading_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the circular mean of the direction label and its consistency per grid cell."""
    return aggregate_headings_by_cell(_read_feature_rows(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a reproducible random split that holds out exactly a quarter of the rows for testing."""
    split_df = dataset.with_split(_read_feature_rows(spark, tables_dir))
    stored_df = write_table(split_df, new_scratch_path(spark, "split"), ["split"])
    return stored_df.select("row_id", *TRACK_KEYS, "split")


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean and scale of each feature."""
    return dataset.feature_statistics(_read_feature_rows(spark, tables_dir))


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign the complete rows to five consecutive folds of balanced size."""
    complete_df = dataset.complete_rows(_read_feature_rows(spark, tables_dir))
    return dataset.with_consecutive_folds(complete_df).select("row_id", "fold")


def dataset_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the rows in the study area and standardise them using training set statistics."""
    split = datasets.split_dataset(_read_feature_rows(spark, tables_dir))
    output_dir = new_scratch_path(spark, "prepared")
    scaled_df, _ = run_concurrently(
        spark,
        lambda: datasets.write_scaled(split, output_dir),
        lambda: datasets.write_unscaled(split, output_dir),
    )
    return scaled_df
