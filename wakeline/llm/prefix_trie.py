"""Build a trie of conversations to measure the savings from sharing common prefixes.

Every distinct prefix of d turns is a node, identified by a 128-bit hash of those turns. Identical
conversations are first deduplicated into one weighted *sequence* with the list of their ids. A
sequence is a leaf unless an anti-join finds it among the proper prefixes of the others. All node
metrics are then sums over the weighted prefixes that pass through the node, so the number of jobs
does not depend on the trie's depth, no text is shuffled, and hot nodes are aggregated map-side.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import alias_columns
from wakeline.llm.conversations import EMPTY_SHA256, concat_sha256, normalize_turns
from wakeline.llm.frames import store
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.skew import (
    GroupSizes,
    GroupTable,
    semi_join_groups,
    salted_join,
)

# The ids in one row of ``ends`` differ only in this many low bits, which bounds the row size.
END_LIST_BITS = 16


@dataclass(frozen=True)
class PrefixTrie:
    """The ``nodes`` and ``ends`` tables of a trie. Nodes are keyed by ``conv_id`` and ``depth``.

    ``conv_id`` is the smallest conversation id passing through the node, and ``turn`` identifies
    the row of that conversation holding the node's last text. ``nodes`` also has ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children`` and two subtree totals: ``n_leaves``, and
    ``saved_tokens``, the UTF-8 bytes saved by storing each node's text only once.

    ``ends`` lists the ``conv_ids`` that end at a node, in ascending order and split into parts of
    bounded size. ``whole`` is true if the part is the node's only one.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a checksum of the comma-joined ids ending there."""
        node_key = ["conv_id", "depth"]
        ids_text = F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias(
            "text"
        )
        parts_df = self.ends.select(*node_key, "part", "whole", ids_text)
        single_part_df = parts_df.where("whole").select(
            *node_key, F.sha2("text", 256).alias("sha256")
        )
        digests_df = single_part_df.union(
            concat_sha256(parts_df.where("NOT whole"), node_key, ",")
        )
        joined_df = self.nodes.join(digests_df, node_key, "left").fillna(
            {"sha256": EMPTY_SHA256}
        )
        return joined_df.withColumnRenamed("sha256", "ends_sha256")

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root).

        ``turns`` is the table that the trie was built from. Together with ``ends``, the result holds
        every conversation in full while storing each shared prefix once. Null roles and texts become
        empty strings. Texts are deduplicated before the shuffle, and hot join keys are salted.
        """
        content_hashes_df = _order_steps(_build_steps(turns, None)).rows.select(
            "conv_id", "depth", "content"
        )
        nodes_df = store(
            self.nodes.join(content_hashes_df, ["conv_id", "depth"], "left")
        )
        texts_df = normalize_turns(turns).select("role", "text").distinct()
        joined_df = salted_join(
            nodes_df, texts_df.withColumn("content", _content_hash()), "content", "left"
        )
        return joined_df.drop("content")

    def leaf_turns(self, turns: DataFrame) -> DataFrame:
        """Return ``turns`` without conversations that are duplicates or prefixes of others.

        Among identical conversations at a leaf, the one with the smallest id is kept with all its
        rows and columns unchanged, including duplicate rows. Rows with a null ``conv_id`` are dropped.
        """
        leaves_df = store(self.nodes.where("n_children = 0").select("conv_id"))
        keyed_df = turns.select(
            F.col("conv_id").cast("long"), "turn", F.struct("*").alias("row")
        )
        return semi_join_groups(
            keyed_df, leaves_df, ["conv_id"], spread_by="turn"
        ).select("row.*")


def _content_hash() -> Column:
    return F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))


def _order_steps(steps: DataFrame) -> OrderedGroups:
    """Order the steps of each conversation and add their zero-based position as ``depth``."""
    ordered_steps = OrderedGroups.of(
        steps, ["conv_id"], ["is_turn", "turn", "content", "copy"]
    )
    return ordered_steps.with_earlier(depth=PrecedingAggregate.count())


def _build_steps(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one step per turn with its content hash and size, plus a root step per conversation."""
    step_cols = alias_columns(
        is_turn=F.lit(True),
        content=_content_hash(),
        copy=F.monotonically_increasing_id(),
        n_bytes=F.octet_length("text"),
    )
    steps = store(normalize_turns(turns).select("conv_id", "turn", *step_cols))
    ids_df = steps.select("conv_id")
    if conv_ids is not None:
        ids_df = ids_df.union(conv_ids.select(F.col("conv_id").cast("long")).dropna())
    roots_df = store(ids_df.distinct()).selectExpr(
        "conv_id", "0 AS n_bytes", "false AS is_turn"
    )
    return steps.unionByName(roots_df, allowMissingColumns=True)


def _preceding_xor(value: Column) -> PrecedingAggregate:
    return PrecedingAggregate(
        value,
        over=lambda column, window: F.zeroifnull(F.bit_xor(column).over(window)),
        per_piece=lambda column, _: F.bit_xor(column),
        combine=lambda acc, x: acc.bitwiseXOR(x),
    )


def _hash_prefixes(steps: DataFrame) -> DataFrame:
    """Compute the ``node`` hash of each conversation's prefix at each ``depth``.

    The hash is the XOR of the (depth, turn content) hashes, so chunks of a very long conversation
    can be processed in parallel.
    """
    step_hashes = {
        name: F.xxhash64(F.lit(name), "depth", "content") for name in ("high", "low")
    }
    hex_halves = (
        F.lpad(F.hex(step_hash.bitwiseXOR(F.col(name))), 16, "0")
        for name, step_hash in step_hashes.items()
    )
    return store(
        _order_steps(steps)
        .with_earlier(
            **{
                name: _preceding_xor(step_hash)
                for name, step_hash in step_hashes.items()
            }
        )
        .with_columns(node=F.unhex(F.concat(*hex_halves)))
        .rows.select("conv_id", "depth", "turn", "n_bytes", "node")
    )


def _group_ids_by_end_node(prefixes_df: DataFrame) -> DataFrame:
    """Group conversation ids by their last ``node``, split into parts of bounded size."""
    end_nodes_df = prefixes_df.groupBy("conv_id").agg(
        F.max(F.struct("depth", "node")).alias("last")
    )
    part = F.shiftright("conv_id", END_LIST_BITS).alias("part")
    sorted_ids = F.sort_array(F.collect_list("conv_id")).alias("conv_ids")
    return store(end_nodes_df.groupBy("last.node", "last.depth", part).agg(sorted_ids))


def _weighted_prefixes(prefixes_df: DataFrame, sequences: GroupTable) -> DataFrame:
    """Return the prefixes of one conversation per sequence, with its ``weight`` and ``is_leaf``."""
    deduplicated_df = sequences.join(prefixes_df, spread_by="depth")
    proper_prefixes_df = (
        deduplicated_df.where("depth < length")
        .select(F.col("node").alias("end"))
        .distinct()
    )
    leaves_df = sequences.rows.join(proper_prefixes_df, "end", "left_anti").selectExpr(
        "conv_id", "true is_leaf"
    )
    flagged_df = store(
        sequences.rows.join(leaves_df, "conv_id", "left").drop("end", "length")
    )
    return sequences.narrowed(flagged_df).join(prefixes_df, spread_by="depth")


def _aggregate_nodes(
    weighted_df: DataFrame, shared_nodes_df: DataFrame, sizes: GroupSizes
) -> DataFrame:
    """Aggregate the weighted prefixes by node.

    ``shared_nodes_df`` lists the nodes shared by multiple sequences. A node's *owner* is the sequence
    with the smallest id passing through it. The owner stores the text that all others reuse, and
    counts the node as a child of its parent. A subtree's total is therefore the sum, over the
    sequences passing through its root, of each sequence's savings from that node to its end.
    """
    with_owner_df = salted_join(
        weighted_df,
        shared_nodes_df.drop("n_rows"),
        "node",
        "left",
        sizes=shared_nodes_df,
    ).withColumns({"least": F.coalesce("least", "conv_id"), "height": -F.col("depth")})
    is_owner = F.col("least") == F.col("conv_id")
    saved_bytes = (F.col("weight") - is_owner.cast("long")) * F.col("n_bytes")
    aggregations = alias_columns(
        turn=F.min_by("turn", "conv_id"),
        parent_conv_id=F.min("parent"),
        n_convs=F.sum("weight"),
        n_children=F.count_if("owns_next"),
        n_leaves=F.count_if("is_leaf"),
        saved_tokens=F.sum(saved_bytes + F.col("saved_below")),
    )
    return (
        OrderedGroups.of(
            store(with_owner_df.drop("node")), ["conv_id"], ["depth"], sizes
        )
        .with_earlier(parent=PrecedingAggregate.last(F.col("least")))
        .reorder("height")
        .with_earlier(
            owns_next=PrecedingAggregate.last(is_owner),
            saved_below=PrecedingAggregate.sum(saved_bytes),
        )
        .rows.groupBy("least", "depth")
        .agg(*aggregations)
        .withColumnRenamed("least", "conv_id")
    )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie whose edges are turns. Two turns match if both role and text are equal.

    ``conv_ids`` optionally lists conversations; those without turns belong to the root and end there.

    Rows are ordered by turn, nulls first, with ties broken by the MD5 of
    ``<role's length>:<role>:<text>``. Null roles and texts are treated as empty, a duplicate row
    counts as another turn, and rows with a null ``conv_id`` are ignored, as are extra columns. Texts
    are hashed in full regardless of length. With no conversations the trie is empty and has no root.
    """
    prefixes_df = _hash_prefixes(_build_steps(turns, conv_ids))
    ends_df = _group_ids_by_end_node(prefixes_df)
    deduplicated_df = ends_df.groupBy(
        F.col("node").alias("end"), F.col("depth").alias("length")
    ).agg(
        *alias_columns(
            conv_id=F.min(F.col("conv_ids")[0]), weight=F.sum(F.size("conv_ids"))
        )
    )
    sequences = GroupTable.store(
        deduplicated_df.withColumn("n_rows", F.col("length") + 1), ["conv_id"]
    )
    weighted_df = _weighted_prefixes(prefixes_df, sequences)
    node_counts_df = weighted_df.groupBy("node").agg(
        *alias_columns(least=F.min("conv_id"), n_rows=F.count("*"))
    )
    shared_nodes_df = store(node_counts_df.where("n_rows > 1"))
    keyed_ends_df = store(
        ends_df.join(
            sequences.rows.selectExpr("end AS node", "conv_id", "weight"), "node"
        )
        .join(shared_nodes_df, "node", "left")
        .withColumn("whole", F.size("conv_ids") == F.col("weight"))
        .selectExpr(
            "coalesce(least, conv_id) AS conv_id", "depth", "part", "whole", "conv_ids"
        )
    )
    return PrefixTrie(
        _aggregate_nodes(weighted_df, shared_nodes_df, sequences.sizes), keyed_ends_df
    )
