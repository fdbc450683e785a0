"""Filter candidate pairs within buckets of any size, without materializing the pairs as rows.

Each bucket is split into *strips* of bounded size, and each pair of strips forms one *tile*. Tiles
are distributed across tasks, which compare pairs using compact summaries and emit only the matches.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import flatten, sizes_to_offsets, concat_ranges, slice_by_size
from wakeline.llm.frames import store
from wakeline.operators.skew import lookup_join

STRIP_ROWS = 1024

_PAIR_BATCH_SIZE = 2**14

# Takes the member fields and the left and right pair indices; returns a mask of matching pairs.
PairPredicate = Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]


def _build_tiles(members: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per tile with its two ``strips``, or one strip for a self-comparison."""
    n_other_strips = F.ceil((F.col("n_rows") - F.col("n_settled")) / STRIP_ROWS)
    n_main_strips = F.ceil(F.col("n_settled") / STRIP_ROWS)
    key_hash = F.xxhash64("key")
    strip = F.when(F.col("settled"), n_other_strips + F.pmod(key_hash, n_main_strips))
    n_partners = F.when(F.col("settled"), n_other_strips).otherwise(
        n_other_strips + n_main_strips
    )
    return (
        members.groupBy(
            "bucket",
            strip.otherwise(F.pmod(key_hash, n_other_strips)).alias("strip"),
            n_partners.alias("n_partners"),
        )
        .agg(F.collect_list(F.struct(*fields)).alias("members"))
        .withColumn("partner", F.expr("explode(sequence(0L, n_partners - 1))"))
        .groupBy("bucket", F.least("strip", "partner"), F.greatest("strip", "partner"))
        .agg(F.collect_list("members").alias("strips"))
        .select("strips")
    )


def _iter_pair_indices(tiles: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left and right pair indices into the flattened members of ``tiles``."""
    tile_offsets = sizes_to_offsets(tiles.value_lengths().to_numpy())
    strip_offsets = sizes_to_offsets(tiles.flatten().value_lengths().to_numpy())
    first_strip = tile_offsets[:-1]
    last_strip = tile_offsets[1:] - 1
    sizes = np.diff(strip_offsets)[first_strip]
    left = concat_ranges(strip_offsets[first_strip], sizes)
    starts = np.maximum(np.repeat(strip_offsets[last_strip], sizes), left + 1)
    counts = np.repeat(strip_offsets[last_strip + 1], sizes) - starts
    for chunk in slice_by_size(sizes_to_offsets(counts), _PAIR_BATCH_SIZE):
        yield np.repeat(left[chunk], counts[chunk]), concat_ranges(
            starts[chunk], counts[chunk]
        )


def _numbers(field: pa.Array) -> np.ndarray:
    """Convert a field to a 1-D NumPy array, or a 2-D array if it holds equal-length lists."""
    if pa.types.is_list(field.type):
        return flatten(field)[0].reshape(len(field), -1)
    return field.to_numpy()


def _filter_multi_group_buckets(members: DataFrame, group: str) -> DataFrame:
    """Keep members of multi-group buckets, flagging each bucket's largest group as ``settled``.

    Buckets with identical members, such as those from one shared passage, are deduplicated.
    """
    largest = F.max(F.struct("n_settled", F.col(group).alias("main"))).alias("largest")
    buckets = store(
        members.groupBy("bucket", group)
        .agg(
            F.count("*").alias("n_settled"), F.bit_xor(F.xxhash64("key")).alias("roll")
        )
        .groupBy("bucket")
        .agg(
            F.sum("n_settled").alias("n_rows"), F.bit_xor("roll").alias("roll"), largest
        )
        .where("largest.n_settled < n_rows")
        .groupBy("roll", "n_rows", "largest.n_settled", "largest.main")
        .agg(F.min("bucket").alias("bucket"))
    )
    joined = lookup_join(members, buckets, "bucket")
    return joined.withColumn("settled", F.col(group) == F.col("main")).drop(group)


def find_candidate_block_pairs(
    postings: DataFrame,
    sets: DataFrame,
    group: str,
    fields: Sequence[str],
    predicate: PairPredicate,
) -> DataFrame:
    """Return distinct block pairs ``a`` <= ``b`` whose sets share a bucket and satisfy ``predicate``.

    ``postings`` lists the ``key`` of each set in each ``bucket``. ``sets`` must be materialized and
    contain that key, a ``block``, the ``group`` column and the ``fields`` the predicate reads. Pairs
    within a group are skipped, and those within a bucket's largest group are never generated.
    """
    field_names = ["block", group, *fields]

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["strips"].flatten().flatten()
            values = {name: _numbers(flat.field(name)) for name in field_names}
            blocks, block_idx = np.unique(values["block"], return_inverse=True)
            for left, right in _iter_pair_indices(batch["strips"]):
                is_cross_group = values[group][left] != values[group][right]
                left = left[is_cross_group]
                right = right[is_cross_group]
                if (is_match := predicate(values, left, right)).any():
                    pairs = block_idx[left[is_match]], block_idx[right[is_match]]
                    pair_codes = np.unique(
                        np.minimum(*pairs) * len(blocks) + np.maximum(*pairs)
                    )
                    a, b = np.divmod(pair_codes, len(blocks))
                    yield pa.record_batch({"a": blocks[a], "b": blocks[b]})

    with_group = postings.select("bucket", "key").join(sets.select("key", group), "key")
    members = _filter_multi_group_buckets(with_group, group).join(sets, "key")
    return (
        _build_tiles(members, field_names)
        .mapInArrow(filter_pairs, "a long, b long")
        .distinct()
    )
