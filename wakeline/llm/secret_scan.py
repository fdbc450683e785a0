"""Finding credentials in texts, in built-in functions only.

A usable credential often has several parts: an identifier, a secret and the endpoint that accepts
them. Some parts give themselves away by their form and are always reported. Others, such as a
random-looking word or a URL, are *weak*: they are reported only if an interval join finds a
complementary part close by in the same *scope*, a paragraph or a ``[section]`` of a settings file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.frames import store, text_or_empty


class CredentialPattern(NamedTuple):
    """A kind of credential part. Its span is the given group, which ends where the match ends."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?[{letters}])" for letters in ("a-z", "A-Z", "0-9")
)

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", "[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "key",
        "secret",
        rf"(?<!{_BASE64})(?={_BASE64}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64}+=*",
    ),
    CredentialPattern(
        "account",
        "identifier",
        rf"(?i)(user(?:_?name)?|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT}([\w.@-]+)",
        group=2,
        min_length=3,
    ),
    CredentialPattern(
        "url", "endpoint", r"""(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
    ),
    CredentialPattern(
        "host",
        "endpoint",
        rf"(?i)(host(?:_?name)?|server|endpoint){_ASSIGNMENT}([\w-]+\.[\w.-]+(?::\d+)?)",
        group=2,
    ),
)
_SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n[\x20\t\r]*(?=\n|\[[\w\x20.-]{1,64}\])"
)
_ALL_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_BREAK)


def _matches(text: Column, number: int, part: CredentialPattern) -> Column:
    """The leftmost matches in order: each one's span length and distance from the previous end."""
    pattern = F.lit(part.pattern)
    whole = F.regexp_extract_all(text, pattern, 0)
    pieces = F.arrays_zip(
        F.split(text, part.pattern).alias("before"),
        whole.alias("whole"),
        F.regexp_extract_all(text, pattern, part.group).alias("span"),
    )
    return F.transform(
        F.filter(pieces, lambda piece: piece["whole"].isNotNull()),
        lambda piece: F.struct(
            F.lit(number).alias("part"),
            (F.length(piece["before"]) + F.length(piece["whole"])).alias("advance"),
            F.length(piece["span"]).alias("length"),
        ),
    )


def _pattern_attribute(field: str) -> Column:
    return F.lit([getattr(part, field) for part in _ALL_PATTERNS])[F.col("part")]


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """One row per candidate part, with its role, position and scope."""
    matches = scanned.select("row", F.posexplode("matches")).select(
        "row", "pos", "col.*"
    )
    so_far = Window.partitionBy("row", "part").orderBy("pos")
    earlier = Window.partitionBy("row").orderBy("start")
    return (
        matches.repartition("row")
        .withColumn("end", F.sum("advance").over(so_far))
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "role": _pattern_attribute("role"),
            }
        )
        .withColumn("scope", F.count_if(F.col("role") == "break").over(earlier))
        .where(
            (F.col("role") != "break")
            & (F.col("length") >= _pattern_attribute("min_length"))
        )
        .select(
            "row",
            "scope",
            "part",
            "start",
            "end",
            (F.col("role") == "secret").alias("secret"),
        )
    )


def _with_linked_flag(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked``: a secret has an identifier or endpoint within reach, or the reverse.

    Intervals meet by an equi-join on the cells of ``reach + 1`` characters that they touch. Each
    cell first shrinks to the extent of its parts, so a part meets at most one row per cell.
    """

    def cells(margin: int) -> Column:
        first = f"greatest(start - {margin}, 0)"
        last = f"(end + {margin})"
        return F.expr(
            f"explode(sequence({first} DIV {reach + 1}, {last} DIV {reach + 1}))"
        )

    extents = (
        parts.withColumn("cell", cells(0))
        .groupBy("row", "scope", "cell", (~F.col("secret")).alias("secret"))
        .agg(F.min("start").alias("other_start"), F.max("end").alias("other_end"))
    )
    near = F.expr(f"other_start <= end + {reach} AND other_end >= start - {reach}")
    return (
        parts.withColumn("cell", cells(reach))
        .join(extents, ["row", "scope", "cell", "secret"], "left")
        .groupBy("row", "part", "start", "end")
        .agg((F.count_if(near) > 0).alias("linked"))
    )


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for every row, repeated rows and null ids included.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``strong``, and
    ``linked``, which says that a complementary part lies at most ``reach`` characters away in its
    scope. Findings are ordered by start, then by kind as listed in ``STRONG_PARTS`` and
    ``WEAK_PARTS``. Those of one kind never overlap. Null and empty texts have none.
    """
    text = text_or_empty()
    # Without a strong part or a secret, a text has nothing that could be reported.
    triggers = [
        *STRONG_PATTERNS,
        *(part for part in WEAK_PATTERNS if part.role == "secret"),
    ]
    triggered = F.greatest(*(text.rlike(part.pattern) for part in triggers))
    matches = F.concat(
        *(_matches(text, *numbered) for numbered in enumerate(_ALL_PATTERNS))
    )
    scanned = store(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.when(triggered, matches).alias("matches"),
        )
    )

    strong = (F.col("part") < len(STRONG_PATTERNS)).alias("strong")
    finding = F.struct(
        _pattern_attribute("kind").alias("kind"), "start", "end", strong, "linked"
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("start", "part", finding.alias("finding")))
    )
    reported = _with_linked_flag(_locate_candidates(scanned), reach).where(
        strong | F.col("linked")
    )
    findings = reported.groupBy("row").agg(in_order["finding"].alias("findings"))
    return scanned.join(findings, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )
