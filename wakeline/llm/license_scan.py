"""Detect each file's licence from its own notice, falling back to the nearest ancestor licence file.

Detecting a file's own licence needs no shuffle: an SPDX tag is used verbatim, and otherwise the text
is matched against templates (``license_matching``). The joins that resolve folder inheritance carry
only paths and match results.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import iter_text_blocks
from wakeline.llm.frames import store, limit_arrow_batch_size, text_or_empty
from wakeline.llm.license_matching import TemplateIndex
from wakeline.llm.license_templates import PROPRIETARY, Template, standard_templates
from wakeline.operators.skew import lookup_join

# A licence filename is either the bare stem (case-insensitive) or the uppercase stem with a qualifier,
# such as LICENSE-2.0, MIT-LICENSE or COPYING.LESSER. Only plain-text document extensions are allowed.
_FILENAME_STEM = "(?:(?:UN)?LICEN[SC]E|COPYING)"
_QUALIFIED_FILENAME = rf"(?:[A-Z0-9]+[-_])?{_FILENAME_STEM}(?:[-_v0-9][\w+-]*)?(?:\.(?:[0-9]|[A-Z]{{2}})[\w+-]*)*"
_UPPERCASE_CODE_EXTENSION = r"\.(?:BAS|BAT|CPP|CS|FOR|JS|PAS|PHP|PY|SQL)$"
LICENSE_FILE_PATTERN = rf"^(?!.*{_UPPERCASE_CODE_EXTENSION})(?:(?i:{_FILENAME_STEM})|{_QUALIFIED_FILENAME})(?i:\.(?:txt|md|markdown|rst))?$"

_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?\)*"
_SPDX_TAG = (
    rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?: +(?:AND|OR|WITH) +{_SPDX_ID})*+)"
)

_MATCH_TYPE = pa.struct({"license": pa.string(), "cosine": pa.float64()})


def _match_closest_template(index: TemplateIndex, is_license_file: Column) -> Column:
    @F.arrow_udf("struct<license: string, cosine: double>")
    def match_templates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for strings, license_file_mask in batches:
            for rows, texts in iter_text_blocks(strings):
                matches = index.identify(
                    texts, license_file_mask[rows].to_numpy(zero_copy_only=False)
                )
                yield pa.array(
                    [match and tuple(match) for match in matches], _MATCH_TYPE
                )

    return match_templates(text_or_empty(), is_license_file)


def _best_match() -> Column:
    """Select the best match: non-proprietary first, then by highest cosine, licence name and path."""
    sort_key = F.struct(
        F.col("license") == PROPRIETARY, -F.col("cosine"), "license", "path"
    )
    return F.min_by(F.struct("license", "cosine", "path"), sort_key).alias("best")


def _inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each folder to its own licence file, or that of its nearest ancestor with one."""
    folder_licenses = (
        files.where("is_license_file")
        .fillna({"license": "NOASSERTION", "cosine": 0.0})
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(_best_match())
    )
    ancestors = (
        files.select("folder")
        .distinct()
        .selectExpr("folder", "explode(sequence(1, size(split(folder, '/')))) AS depth")
        .withColumn("ancestor", F.expr("substring_index(folder, '/', depth)"))
    )
    folder_licenses = store(folder_licenses.select("ancestor", "best.*"))
    nearest = F.min_by(F.struct("license", "cosine", "path"), -F.col("depth")).alias(
        "nearest"
    )
    inherited = (
        lookup_join(ancestors, folder_licenses, "ancestor")
        .groupBy("folder")
        .agg(nearest)
    )
    output_columns = ("folder", "above_license", "above_cosine", "above_path")
    return store(inherited.select("folder", "nearest.*").toDF(*output_columns))


def scan_licenses(
    files: DataFrame, templates: Sequence[Template] | None = None, margin: float = 0.01
) -> DataFrame:
    """Detect the licence of each file in a DataFrame of ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, the ``cosine`` of the match, ``origin`` (``notice``,
    ``license_file``, ``inherited`` or ``none``) and ``declared_in``, the path of the declaring file.
    ``templates`` defaults to ``standard_templates``; every task holds a copy of the template index.

    A file's own notice takes precedence, wherever it appears in the text. The first SPDX tag is used
    verbatim, with a cosine of 1. Otherwise the licence comes from the longest passage whose match
    beats every other licence by at least ``margin``. Ties are broken by highest cosine, then licence
    name, but any licence grant outranks "all rights reserved". A licence file is compared as a
    whole. If it matches nothing, its folder gets ``NOASSERTION`` instead of an ancestor's licence.

    Rows with a null path inherit nothing, and rows with null or empty text can only inherit.
    Duplicate rows and rows with null ids are preserved.
    """
    limit_arrow_batch_size(files.sparkSession)
    index = TemplateIndex(
        standard_templates() if templates is None else templates, margin
    )
    path_parts = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    folder_parts = F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0)))
    is_license_file = (
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
    )
    scanned = files.select(
        "doc_id",
        "path",
        F.array_join(F.array_prepend(folder_parts, "."), "/").alias("folder"),
        is_license_file.alias("is_license_file"),
        F.regexp_extract(text_or_empty(), _SPDX_TAG, 1).alias("tag"),
        _match_closest_template(index, is_license_file).alias("closest"),
    )
    own_license = F.expr("if(tag = '', closest, (tag AS license, 1D AS cosine))")
    matched = store(
        scanned.withColumn("own", own_license).select(*scanned.columns[:-2], "own.*")
    )
    return lookup_join(
        matched, _inherited_licenses(matched), "folder", "left"
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, above_license) AS license",
        "coalesce(cosine, above_cosine) AS cosine",
        """CASE WHEN license IS NOT NULL THEN if(is_license_file, 'license_file', 'notice')
                WHEN above_license IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        "if(license IS NULL, above_path, path) AS declared_in",
    )
