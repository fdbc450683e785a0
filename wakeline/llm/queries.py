"""Predefined queries that apply the corpus operators to the ``documents`` and ``labels`` tables.

Each query takes ``(spark, tables_dir)``. Where an operator returns texts or token ids, its query
returns their sizes and checksums, which are small enough to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.attention import AttentionModel
from wakeline.llm.domains import DomainModel
from wakeline.llm.exact_dedup import mark_exact_duplicates
from wakeline.llm.frames import store
from wakeline.llm.jaccard_join import jaccard_groups
from wakeline.llm.minhash_dedup import minhash_groups
from wakeline.llm.mixing import classify_domains, fit_mixture, with_sampling_rates
from wakeline.llm.packing import split_into_chunks, assign_chunks_to_sequences
from wakeline.llm.quality_classifier import fit_quality_model, score_quality
from wakeline.llm.quality_rules import BASE_COUNTS, apply_quality_rules
from wakeline.llm.repeated_spans import remove_repeated_spans
from wakeline.llm.secret_scan import STRONG_PATTERNS, find_secrets
from wakeline.llm.token_store import write_token_store
from wakeline.llm.tokenization import ID_DTYPE, DocumentEncoder, resolve_tokenizer_path
from wakeline.sources.folders import repartition_if_small
from wakeline.sources.scratch import create_temp_folder

TOKENIZER_FILENAME = "byte_bpe_50k.json"

# Fraction of all tokens to keep when sampling the language mixture.
MIX_TOKEN_SHARE = 0.5


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return repartition_if_small(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(spark: SparkSession, tables_dir: str) -> AttentionModel:
    """Train the quality classifier on two thirds of ``labels``, holding out the rest for testing."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~_is_held_out())
    return fit_quality_model(read_documents(spark, tables_dir), labels)


def train_language_classifier(docs: DataFrame) -> DomainModel:
    """Train a domain classifier that uses each document's language as its label."""
    return DomainModel.fit(docs.select("text", F.col("lang").alias("domain")))


def repeated_span_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and return removal statistics per document."""
    return remove_repeated_spans(
        read_documents(spark, tables_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _format_spans(findings: Column) -> Column:
    spans = F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return F.array_join(spans, ",")


def _count_findings(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts and a checksum of each document's strong findings, plus all finding spans."""
    return find_secrets(read_documents(spark, tables_dir)).select(
        "doc_id",
        *(
            _count_findings(spec.kind).alias(f"n_{spec.kind}")
            for spec in STRONG_PATTERNS
        ),
        F.sha2(_format_spans(F.filter("findings", lambda f: f["strong"])), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings")).alias("spans"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return mark_exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's group and link count at Jaccard similarity 0.9 on 3-word shingles."""
    return jaccard_groups(read_documents(spark, tables_dir), width=3, similarity=0.9)


def minhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's MinHash duplicate group at similarity 0.85 on 3-word shingles."""
    groups = minhash_groups(read_documents(spark, tables_dir), width=3, similarity=0.85)
    return groups.drop("estimated_similarity")


def mixture_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's language posteriors and sampling rate, upweighting rare languages.

    Each row also includes its most likely ``domain`` and that domain's token totals, which show
    whether the target was missed.
    """
    docs = read_documents(spark, tables_dir)
    model = train_language_classifier(docs)
    classified = store(classify_domains(docs, model, F.col("source")))
    mixture = fit_mixture(classified, model, token_share=MIX_TOKEN_SHARE)
    domains = F.lit(list(model.domains))
    top_domain_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    with_rates = with_sampling_rates(classified, mixture).withColumns(
        {
            "domain": domains[top_domain_index],
            "posteriors": F.map_from_arrays(domains, "posteriors"),
        }
    )
    # Safe to broadcast: the classifier limits the number of domains.
    report = F.broadcast(mixture.report(spark))
    doc_cols = ("doc_id", "source", "n_tokens", "posteriors", "rate", "copies")
    return with_rates.join(report, "domain").select(*doc_cols, *report.columns)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it was held out of training."""
    model = train_quality_model(spark, tables_dir)
    return score_quality(read_documents(spark, tables_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    evaluated = apply_quality_rules(read_documents(spark, tables_dir))
    return evaluated.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "failed_rules"
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a token store, read it back and return each document's offset, length and checksum."""
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=2
    )
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    token_store = write_token_store(docs, create_temp_folder(spark), encoder)
    return token_store.read().select(
        "doc_id",
        "start",
        F.expr(f"length(ids) DIV {ID_DTYPE.itemsize}").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=1
    )
    chunks = split_into_chunks(read_documents(spark, tables_dir), encoder)
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
