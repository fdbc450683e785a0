"""Finding equal texts with a two-pass Bloom filter, in built-in functions only.

The first pass sets a few bits for each text's hash and keeps the bits that were set twice. The
second pass probes those bits. A row with an unset bit is certainly unique and goes straight
through; only the others are shuffled and compared, by SHA-256.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import store, text_or_empty
from wakeline.operators.skew import GroupTable, broadcast_limit

# A hash sets one bit in each 16-bit lane of a single 64-bit word, so a probe is one lookup.
_NUM_HASHES = 4
# A broadcast row holds a word's number, its bits and a header.
_BYTES_PER_WORD = 24


def _bloom_word_index(text_hash: Column, n_words: int) -> Column:
    return F.shiftrightunsigned(text_hash, 4 * _NUM_HASHES) % n_words


def _bloom_bit_masks(text_hash: str) -> list[Column]:
    return [
        F.expr(
            f"shiftleft(1L, {16 * lane} + int(shiftright({text_hash}, {4 * lane}) & 15))"
        )
        for lane in range(_NUM_HASHES)
    ]


def _build_duplicate_filter(hashed: DataFrame) -> DataFrame:
    """The filter, as a stored table of the words in which some probe could succeed."""
    bits = hashed.select(
        "word", F.explode(F.array(*_bloom_bit_masks("text_hash"))).alias("bit")
    )
    twice = bits.groupBy("word", "bit").count().where("count > 1")
    words = twice.groupBy("word").agg(F.bit_or("bit").alias("twice"))
    return store(words.where(F.bit_count("twice") >= _NUM_HASHES))


def _fold_filter(words: DataFrame, n_words: int) -> tuple[DataFrame, int]:
    """The filter within the broadcast limit, and the number of places that its words are dealt to.

    Words laid on top of each other keep all their bits, so folding can only add suspects.
    """
    most = max(broadcast_limit(words.sparkSession) // _BYTES_PER_WORD, 1)
    if n_words <= most or words.count() <= most:
        return words, n_words
    places = words.groupBy((F.col("word") % most).alias("word"))
    return store(places.agg(F.bit_or("twice").alias("twice"))), most


def flag_duplicate_candidates(
    docs: DataFrame, payload: Column, bits_per_row: int = 32
) -> DataFrame:
    """Return ``payload``, ``doc_id``, ``text_sha256`` and ``suspect``, which no repeat escapes.

    The probe never shuffles. With 32 bits per row, about two unique rows in a thousand are
    suspected too. A filter beyond the broadcast limit is folded to fit, and then suspects more: at
    the default limit, about four in a hundred once there are twenty million groups of copies.
    """
    n_words = docs.count() * bits_per_row // 64 + 1
    hashed = docs.select(
        payload.alias("payload"),
        "doc_id",
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).withColumn("word", _bloom_word_index(F.col("text_hash"), n_words))
    words, n_places = _fold_filter(_build_duplicate_filter(hashed), n_words)
    placed = hashed.withColumn("word", F.col("word") % n_places)
    probed = placed.join(F.broadcast(words), "word", "left")
    hits = (
        F.zeroifnull("twice").bitwiseAND(bit) != 0
        for bit in _bloom_bit_masks("text_hash")
    )
    return probed.select(
        "payload", "doc_id", "text_sha256", F.least(*hits).alias("suspect")
    )


def _resolve_duplicates(
    docs: DataFrame, payload: Column, bits_per_row: int
) -> DataFrame:
    probed = flag_duplicate_candidates(docs, payload, bits_per_row)
    unique = probed.where(~F.col("suspect")).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    # Once stored, the row numbers are stable, and they tell repeated rows apart.
    suspects = store(
        probed.where("suspect").withColumn("row", F.monotonically_increasing_id())
    )
    groups = (
        suspects.groupBy("text_sha256")
        .agg(
            F.expr("max(struct(doc_id keep_id, row keep_row)) last"),
            F.expr("count(*) n_rows"),
        )
        .selectExpr("text_sha256", "last.*", "n_rows", "n_rows AS group_size")
    )
    compared = GroupTable.store(groups, ["text_sha256"]).join(suspects, spread_by="row")
    compared = compared.withColumn("kept", F.col("row") == F.col("keep_row"))
    return unique.unionByName(compared.select(unique.columns))


def mark_exact_duplicates(docs: DataFrame, bits_per_row: int = 32) -> DataFrame:
    """Say for every row which row with an identical text stays: the one with the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts are not
    normalised, except that null equals empty. A null id is the smallest. Repeated rows each count
    towards ``group_size``, and exactly one row of a group is kept even if ids tie.
    """
    marked = _resolve_duplicates(docs, F.col("doc_id"), bits_per_row)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, bits_per_row: int = 32) -> DataFrame:
    """The rows that ``mark_copies`` keeps, with all their columns unchanged."""
    return (
        _resolve_duplicates(docs, F.struct("*"), bits_per_row)
        .where("kept")
        .select("payload.*")
    )
