"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "bucket",
    "cell",
    "component_id",
    "copies",
    "count",
    "domain",
    "draw",
    "ids",
    "kept",
    "key",
    "label",
    "length",
    "license",
    "n_words",
    "offset",
    "payload",
    "piece",
    "rank",
    "rate",
    "row",
    "score",
    "signals",
    "size",
    "start",
    "word",
    "with.dot",
)

Row = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate sentences of random words. Short words recur frequently."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return " ".join(word + "." if rng.random() < 0.1 else word for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty and very long texts, duplicate rows and ids, and special characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, generate_text(5, 60)),
        (5, generate_text(5, 60)),
        (6, generate_text(6, 60)),
        (6, generate_text(7, 60)),
        (None, generate_text(8, 60)),
        (None, generate_text(9, 60)),
        (None, None),
        (-7, "Ünï cödé   wörds　 😀 \x00 \x1c\u0085 it's  <|endoftext|> 12 \n\n" * 12),
        (2**62, generate_text(10, 200_000)),
        (8, "x" * 5000),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Row], clashing: bool = False
) -> DataFrame:
    """Create a three-partition ``documents`` DataFrame, optionally adding ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    docs = docs.withColumns(
        {
            "lang": F.when(F.col("doc_id") % 2 == 0, "en"),
            "source": F.when(F.col("doc_id") % 3 > 0, "web"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


def assert_matches_sql(actual: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query on ``documents``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
