"""Distribute a training set across executors as random, bounded-size shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.learning.grid import Hyperparameters
from wakeline.learning.solvers import Shard, Stack
from wakeline.operators.dataset import (
    FOLDS,
    ROW_ID,
    Scaler,
    random_fold_starts,
    random_order,
    standardise,
)
from wakeline.operators.ranks import values_at_ranks
from wakeline.schema import LABEL
from wakeline.sources.scratch import cached

# The shard count depends on the row count, not the cluster size, so training is reproducible across
# clusters. Even the smallest dataset is sharded, so weight averaging applies at every scale. Set
# this config key to request more shards and increase parallelism when training few networks.
MIN_SHARDS_KEY = "spark.wakeline.minTrainingShards"
MIN_SHARDS = 2
MAX_SHARD_ROWS = 250_000

# A shard of this size gets enough optimizer steps per epoch, regardless of the shard count.
TARGET_SHARD_ROWS = 125_000

# Maximum number of shards a task holds in memory at once.
SHARDS_PER_TASK = 10

# With this many networks per lane, the fixed overhead is low enough to run more lanes than cores.
TARGET_NETWORKS_PER_LANE = 100

VALIDATION_INTERVAL = 10

# Executors tree-aggregate the shard results with this fan-in until they are small enough to collect.
FAN_IN = 32
MAX_FETCHED_BYTES = 4 * 2**20

_PARTIAL_SCHEMA = "stack int, part int, sums binary"

# Measured runtime of one hidden unit by activation, relative to relu.
_HIDDEN_UNIT_COSTS = {"identity": 0.2, "tanh": 1.8, "relu": 1.0}

# A kernel returns one row of sums per network, either for a single shard or for each of several.
Kernel = Callable[[Stack, Shard], np.ndarray]
MultiShardKernel = Callable[[Stack, Sequence[Shard]], Sequence[np.ndarray]]


@dataclass(frozen=True)
class ShardedDataset:
    """Cached, standardised training data with one packed shard per row.

    With fewer shards than cores, each shard is replicated across several ``lanes`` and the networks
    are divided among them. With more shards than cores, a partition holds several shards. Neither
    layout affects the results. ``fingerprint`` is a content hash that identifies the input rows.
    """

    packed: DataFrame
    scaler: Scaler
    n_rows: int
    fingerprint: int
    shards: int
    lanes: int

    @property
    def fineness(self) -> float:
        """Ratio of the shard size the solver steps are tuned for to the actual size, at least 1."""
        return max(self.shards / max(MIN_SHARDS, self.n_rows / TARGET_SHARD_ROWS), 1.0)

    def sum_over_shards(
        self,
        kernel: Kernel | MultiShardKernel,
        stacks: Sequence[Stack],
        multi_shard: bool = False,
    ) -> list[np.ndarray]:
        """Run the kernel for every stack on every shard in one job and sum the results per stack.

        If ``multi_shard`` is true, the kernel receives a task's shards together.
        """
        lane_by_stack, lane_loads = {}, [0.0] * self.lanes
        for index in sorted(
            range(len(stacks)), key=lambda index: -_estimate_total_cost(stacks[index])
        ):
            lane_by_stack[index] = lane_loads.index(min(lane_loads))
            lane_loads[lane_by_stack[index]] += _estimate_total_cost(stacks[index])

        def apply_kernel(stack: Stack, shards: Sequence[Shard]) -> Sequence[np.ndarray]:
            # Ignore overflow in a diverging network: it shows in its score and affects no others.
            with np.errstate(all="ignore"):
                return (
                    kernel(stack, shards)
                    if multi_shard
                    else [kernel(stack, shard) for shard in shards]
                )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for current_lane, shard_ids, shards in _iter_shard_groups(batches):
                for index in (
                    index
                    for index, lane in lane_by_stack.items()
                    if lane == current_lane
                ):
                    for shard_id, sums in zip(
                        shard_ids, apply_kernel(stacks[index], shards)
                    ):
                        yield _make_partial_batch(index, shard_id, sums)

        partials = self.packed.mapInArrow(process_partition, _PARTIAL_SCHEMA)
        n_parts = self.shards
        bytes_per_part = sum(8 * stack.state.size for stack in stacks)
        while n_parts > 1 and n_parts * bytes_per_part > MAX_FETCHED_BYTES:
            n_parts = math.ceil(n_parts / FAN_IN)
            grouped = partials.withColumn("node", F.col("part") % n_parts).groupBy(
                "stack", "node"
            )
            partials = grouped.applyInArrow(_sum_partials, _PARTIAL_SCHEMA)
        totals = [0.0] * len(stacks)
        for index, _, sums in sorted(partials.collect()):
            totals[index] += np.frombuffer(sums).reshape(len(stacks[index].alpha), -1)
        return totals


def _split_boundaries(n_rows: int) -> list[int]:
    """Return the start ranks of each fold's validation split and training split, in that order."""
    n_validation = n_rows // VALIDATION_INTERVAL
    boundaries = []
    for fold, fold_start in enumerate(random_fold_starts(n_rows)):
        boundaries += [fold_start, fold_start + (n_validation + fold) // FOLDS]
    return boundaries


@contextmanager
def sharded(
    complete: DataFrame,
    scaler: Scaler,
    ids: Sequence[str] = ROW_ID,
    networks: int = 1,
    label: str = LABEL,
) -> Iterator[ShardedDataset]:
    """Shuffle complete rows into shards once, to train the given number of ``networks`` in parallel.

    The model inputs are the scaler's features. A row's shard, position, fold and train/validation
    split are all derived from hashes of its ids, so a lost shard is recomputed deterministically.
    """
    content_hash = F.zeroifnull(F.bit_xor(F.xxhash64(*ids, *scaler.features, label)))
    n_rows, fingerprint = complete.agg(F.count("*"), content_hash).first()
    spark = complete.sparkSession
    requested_shards = int(spark.conf.get(MIN_SHARDS_KEY, "0"))
    n_shards = max(math.ceil(n_rows / MAX_SHARD_ROWS), requested_shards, MIN_SHARDS)
    n_cores = spark.sparkContext.defaultParallelism
    n_lanes = _choose_lane_count(n_shards, n_cores, networks)
    fold_hash = random_order("fold", ids)
    pack = partial(
        _pack_shard, zone_starts=values_at_ranks(complete, fold_hash, _split_boundaries)
    )
    shard_hash = random_order("shard", ids)
    values = F.array(*scaler.features, label)
    packed = (
        standardise(complete, scaler)
        .select(
            F.pmod(shard_hash, F.lit(n_shards)).cast("int").alias("shard"),
            F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1))).alias("lane"),
            shard_hash.alias("draw"),
            fold_hash.alias("lot"),
            values.cast("array<float>").alias("values"),
        )
        .repartitionById(n_shards * n_lanes, F.col("shard") * n_lanes + F.col("lane"))
        .mapInArrow(
            pack, "shard int, lane int, size long, n_validation long, matrix binary"
        )
    )
    if n_shards > n_cores:
        packed = packed.repartitionById(
            _choose_task_count(n_shards, n_cores), F.col("shard")
        )
    with cached(packed):
        yield ShardedDataset(packed, scaler, n_rows, fingerprint, n_shards, n_lanes)


def _choose_lane_count(n_shards: int, n_cores: int, networks: int) -> int:
    """Return the lane count that fills one wave of tasks, or two if that leaves fewer cores idle."""
    one_wave_lanes = n_cores // n_shards
    two_wave_lanes = 2 * n_cores // n_shards
    if (
        two_wave_lanes > 2 * one_wave_lanes
        and networks >= two_wave_lanes * TARGET_NETWORKS_PER_LANE
    ):
        return two_wave_lanes
    return max(min(one_wave_lanes, networks), 1)


def _choose_task_count(n_shards: int, n_cores: int) -> int:
    """Return the smallest task count that minimizes the maximum number of shards per core."""
    n_waves = math.ceil(n_shards / (n_cores * SHARDS_PER_TASK))
    return math.ceil(n_shards / math.ceil(n_shards / (n_cores * n_waves)))


def _pack_shard(
    batches: Iterator[pa.RecordBatch], zone_starts: list[int]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        rows = pa.concat_batches(batches)
        fold, is_train = divmod(
            np.searchsorted(zone_starts, rows["lot"], "right") - 1, 2
        )
        *features, labels = rows["values"].flatten().to_numpy().reshape(len(rows), -1).T
        matrix = np.array([*features, np.ones(len(rows)), labels, fold], np.float32)
        shard = {
            "shard": rows["shard"][:1],
            "lane": rows["lane"][:1],
            "size": [len(rows)],
            "n_validation": [len(rows) - is_train.sum()],
            "matrix": [matrix[:, np.lexsort((rows["draw"], is_train))].tobytes()],
        }
        yield pa.record_batch(shard)


def _unpack_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, int], Shard]]:
    """Yield each packed shard's metadata and a zero-copy view of its matrix."""
    for batch in batches:
        for metadata, packed in zip(
            batch.drop_columns("matrix").to_pylist(), batch["matrix"]
        ):
            matrix = np.frombuffer(packed.as_buffer(), np.float32).reshape(
                -1, metadata["size"]
            )
            yield metadata, Shard(matrix, metadata["n_validation"])


def _iter_shard_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[int], list[Shard]]]:
    """Yield ``(lane, shard_ids, shards)`` for each group of shards a task processes together."""
    for lane, unpacked in groupby(
        _unpack_shards(batches), lambda item: item[0]["lane"]
    ):
        for group in batched(unpacked, SHARDS_PER_TASK):
            yield lane, [metadata["shard"] for metadata, _ in group], [
                shard for _, shard in group
            ]


def estimate_network_cost(params: Hyperparameters) -> float:
    """Estimate the per-row runtime of one additional network, in hidden-unit equivalents."""
    cost = 5 + _HIDDEN_UNIT_COSTS[params.activation] * params.hidden_size
    return 2 * cost if params.solver == "lbfgs" else cost


def estimate_stack_overhead(params: Hyperparameters) -> float:
    """Estimate a stack's fixed per-row overhead from small batches, in hidden-unit equivalents."""
    return 50 if params.solver == "lbfgs" else 230


def _estimate_total_cost(stack: Stack) -> float:
    params = Hyperparameters(
        stack.activation, hidden_size=stack.hidden_size, solver=stack.solvers[0]
    )
    return len(stack.alpha) * estimate_network_cost(params) + estimate_stack_overhead(
        params
    )


def _make_partial_batch(
    stack_index: int, part_id: int, sums: np.ndarray
) -> pa.RecordBatch:
    keys = [pa.array([key], pa.int32()) for key in (stack_index, part_id)]
    return pa.record_batch(
        [*keys, pa.array([sums.tobytes()])], names=["stack", "part", "sums"]
    )


def _sum_partials(partials: pa.Table) -> pa.Table:
    rows = partials.sort_by("part").to_pylist()
    total = sum(np.frombuffer(row["sums"]) for row in rows)
    return pa.table(_make_partial_batch(rows[0]["stack"], rows[0]["node"], total))
