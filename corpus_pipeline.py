"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last returns a subset of ``docs`` with
all columns unchanged, including any extra ones. Empty input produces empty output, and null text
is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.exact_dedup import drop_exact_duplicates
from wakeline.llm.frames import store
from wakeline.llm.jaccard_join import drop_near_duplicates
from wakeline.llm.mixing import classify_domains, fit_mixture, mix_documents
from wakeline.llm.packing import pack_documents
from wakeline.llm.quality_classifier import filter_by_quality_score
from wakeline.llm.queries import (
    MIX_TOKEN_SHARE,
    TOKENIZER_FILENAME,
    train_language_classifier,
    read_documents,
    train_quality_model,
)
from wakeline.llm.stages import run_stages
from wakeline.llm.tokenization import DocumentEncoder, resolve_tokenizer_path
from wakeline.sources.scratch import create_temp_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5. If there are no labels, keep all rows.

    The score depends only on the text, so duplicate rows are kept or dropped together and null
    ids have no effect.
    """
    return filter_by_quality_score(docs, train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null ids rank lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Rows are linked when their five-word shingles have a Jaccard similarity of at least 0.8. A row
    with a null id is kept only if its cluster has no other id. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, weighting each language by the square root of its token count.

    Rows are never upsampled: a language with too few tokens is kept in full, and the shortfall is
    redistributed to the others. Language shares are inferred from the text of every row, including
    rows with a null language or id. Duplicate rows are kept or dropped together.
    """
    model = train_language_classifier(docs)
    memberships_df = store(classify_domains(docs, model))
    return mix_documents(
        docs, fit_mixture(memberships_df, model, token_share=MIX_TOKEN_SHARE)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, using EOS token id 1 and padding token id 0.

    Duplicate rows are each packed, and a null document id appears as null in its sequence's list
    of document ids.
    """
    return pack_documents(
        docs,
        DocumentEncoder(spark, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=1),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output as Parquet under its name.

    Rerunning with the same ``output_dir`` resumes after the last completed stage. If it is omitted,
    outputs are kept in the shared scratch directory until the application exits.
    """
    checkpoint_dir = output_dir or create_temp_folder(spark)
    return run_stages(read_documents(spark, sf_dir), STAGES, sf_dir, checkpoint_dir)
