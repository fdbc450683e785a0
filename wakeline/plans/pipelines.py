"""Save and load ``pyspark.ml`` models as versioned outputs, and export networks in that format."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wakeline.learning.estimators import to_pipeline_model
from wakeline.learning.network import get_first_valid_network
from wakeline.sources.folders import is_folder
from wakeline.sources.versions import (
    current_version_path,
    has_complete_version,
    new_version,
)


def _resolve_model_path(spark: SparkSession, path: str) -> str:
    return (
        current_version_path(spark, path) if has_complete_version(spark, path) else path
    )


def save_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model. The previous version is replaced only after the write completes."""
    with new_version(spark, path) as version_dir:
        model.save(version_dir)


def pipeline_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``load_pipeline`` would find a model at this path."""
    return is_folder(spark, f"{_resolve_model_path(spark, path)}/stages")


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version at this path, or a model written by ``PipelineModel.save``."""
    return PipelineModel.load(_resolve_model_path(spark, path))


def export_network(models_df: DataFrame, output_dir: str) -> PipelineModel | None:
    """Export the first valid saved model and its scaler to ``pipeline`` as a ``PipelineModel``.

    Returns the reloaded model. If no model is valid, writes nothing and returns ``None``.
    """
    spark = models_df.sparkSession
    path = f"{output_dir}/pipeline"
    if (network := get_first_valid_network(models_df)) is None:
        return None
    save_pipeline(spark, to_pipeline_model(network), path)
    return load_pipeline(spark, path)
