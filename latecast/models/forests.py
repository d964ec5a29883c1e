"""Class-balanced decision trees, random forests and extremely randomised trees, of any depth.

Training is distributed as in PLANET (Panda et al., 2009). Nodes with too many samples for one task
are split level by level: Spark aggregates their histograms, executors choose the splits, and only
the splits are collected. This builds the small *top trees*. The remaining frontier nodes are packed
into size-bounded groups of subtrees (*patches*), the rows are partitioned by patch, and each task
builds its subtrees in full.

The subtrees make up nearly all of a forest, so they stay in a DataFrame. For scoring, rows are
routed through the top trees and joined to their patches. A forest used only for validation is never
materialized: each task builds its subtrees, scores the rows routed to them, and discards them.

Building subtrees shuffles one copy of every row per tree, packed in blocks. Shallow trees are small
regardless of row count, so on a large table they are built entirely as top trees, and are trained
and scored without shuffling any rows. Deep trees on a feature layout with few bin combinations need
no top-level splits: duplicate rows are aggregated before they are replicated, so each tree's
samples fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, pmod, sequence, struct, xxhash64

from latecast.columns import NO_FOLD
from latecast.functions.values import array_literal
from latecast.models.blocks import (
    BLOCK_ROWS,
    BinnedRows,
    RowCodec,
    decode_blocks,
    cached_blocks,
)
from latecast.models.combinations import CombinationEncoder
from latecast.models.design import Batch, Design, SlotMatrix, get_input_columns
from latecast.models.growing import (
    TreeBuilder,
    FrontierNodes,
    Samples,
    Splits,
    SplitHistograms,
    HistogramInput,
    bootstrap_copies,
    tree_hashes,
)
from latecast.models.passes import (
    coalesce_batches,
    to_binary_segments,
    warm_up_allocator,
    sum_per_model,
    task_per_group,
)
from latecast.models.settings import Fit, ModelSettings, fit_per_design
from latecast.models.training_data import TrainingData, rows_per_task
from latecast.models.trees import LEAF, NODE_TYPES, Nodes, BitmapRouter
from latecast.session import create_local_df
from latecast.sources.storage import stored

# Trees up to this depth have at most 511 nodes.
SHALLOW_DEPTH = 8
# Sentinel patch ID for top-tree leaves that will not be split further; this patch has no nodes.
_NO_SUBTREE = 0
# Leaf values are rounded to multiples of this step so that sums are exact and order-independent.
_QUANTIZATION_STEP = 2.0**-40
_HISTOGRAM_BATCH_SIZE = 50_000
_SHUFFLE_BATCH_ROWS = 20_000

_SUBTREE_SCHEMA = "patch int, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in NODE_TYPES.items()
)
_HISTOGRAM_SCHEMA = "at long, bin long, on_time long, late long"
_SPLIT_SCHEMA = (
    "at long, slot long, on_time long, late long, threshold double, gain double"
)


class TopTrees(NamedTuple):
    """The upper levels of every tree; node t is the root of tree t.

    For each leaf, ``patch`` identifies the patch holding its subtree and ``share`` is its fraction
    of the training rows. A patch's first nodes are its subtree roots, in the same order as the
    corresponding leaves here.
    """

    nodes: Nodes
    patch: np.ndarray
    share: np.ndarray

    def leaves_of(self, patch: int) -> np.ndarray:
        return np.flatnonzero((self.patch == patch) & (self.nodes.left == LEAF))


class SmallForest(NamedTuple):
    """Complete trees small enough to broadcast to every task; node t is the root of tree t."""

    nodes: Nodes
    trees: int

    def scores(self, matrix: SlotMatrix) -> np.ndarray:
        router = BitmapRouter(self.nodes, matrix)
        values = np.rint(self.nodes.value / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        return (
            sum(router.look_up(tree, values) for tree in range(self.trees)) / self.trees
        )


class SubtreeSource(NamedTuple):
    """A ``table`` keyed by ``patch``, and a ``nodes`` function mapping a patch's rows to nodes."""

    table: DataFrame
    nodes: Callable[[pa.Table], Nodes]


@dataclass(frozen=True)
class Forest:
    """A forest limited to its first ``trees`` trees and to a maximum ``depth``.

    The score is the mean of the trees' delay probabilities. Until the subtrees are materialized,
    ``ungrown`` holds the training rows needed to build them. A forest trained on aggregated rows
    (``merged``) also deduplicates rows before scoring.
    """

    top: TopTrees
    patches: DataFrame
    trees: int
    depth: int | None
    ungrown: SubtreeSource | None = None
    merged: bool = False

    def cut(self, settings: ModelSettings) -> Forest:
        """Truncate to the smaller forest that training with ``settings`` would produce."""
        return replace(self, trees=settings.trees or 1, depth=settings.max_depth)

    def for_scoring(self) -> Forest | SmallForest:
        """Return only the top trees if no subtree is within the tree and depth limits, else self."""
        nodes = self.top.nodes
        in_limits = (nodes.tree < self.trees) & (nodes.level < (self.depth or math.inf))
        if (self.top.patch[in_limits] != _NO_SUBTREE).any():
            return self
        return SmallForest(
            nodes._replace(left=np.where(in_limits, nodes.left, LEAF)), self.trees
        )

    def stored(self) -> Forest:
        """Materialize the subtrees, which until then are a lazy plan over the training rows."""
        return replace(self, patches=stored(self.patches, "forest"), ungrown=None)

    def gains(self, width: int) -> np.ndarray:
        """Return the total impurity decrease from the splits on each feature slot."""
        subtree_nodes_df = self.patches.selectExpr(
            "inline(arrays_zip(tree, level, slot, gain))"
        )
        nodes_df = subtree_nodes_df.union(
            self._top_table().select(*subtree_nodes_df.columns)
        )
        included_df = nodes_df.filter(
            f"tree < {self.trees} AND level < {self.depth or 2**31}"
        )
        totals_df = included_df.groupBy("slot").agg(
            expr("double(sum(cast(gain AS decimal(30, 12))))")
        )
        slots, gains = (column.to_numpy() for column in totals_df.toArrow().columns)
        return np.bincount(slots, gains, width)

    def save(self, path: str) -> None:
        limit_exprs = (
            f"{self.trees} AS trees",
            f"int({self.depth or 'NULL'}) AS depth",
        )
        self._top_table().selectExpr("*", *limit_exprs).write.parquet(f"{path}/top")
        self.patches.write.parquet(f"{path}/patches")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        table = spark.read.parquet(f"{path}/top").toArrow().sort_by("node")
        nodes = Nodes(*(table[name].to_numpy() for name in Nodes._fields))
        top = TopTrees(nodes, table["patch"].to_numpy(), table["share"].to_numpy())
        subtrees_df = spark.read.schema(_SUBTREE_SCHEMA).parquet(f"{path}/patches")
        return cls(
            top, subtrees_df, table["trees"][0].as_py(), table["depth"][0].as_py()
        )

    def _top_table(self) -> DataFrame:
        nodes, patch_ids, row_fractions = self.top
        columns = {
            "node": np.arange(nodes.size),
            **nodes._asdict(),
            "patch": patch_ids,
            "share": row_fractions,
        }
        return self.patches.sparkSession.createDataFrame(pa.table(columns))


def fit_forests(
    data: TrainingData,
    fits: Sequence[Fit],
    resample: bool = False,
    random_thresholds: bool = False,
) -> list[Forest]:
    """Fit a forest per spec, or a single tree over all feature slots if ``trees`` is unset."""
    bootstrap_sizes = (
        _compute_bootstrap_sizes(data, max(fit.settings.trees for fit in fits))
        if resample
        else {}
    )

    def fit_forest(fit: Fit) -> Forest:
        design, settings = fit
        class_sizes = data.class_sizes[design.fold]
        grower = TreeBuilder(
            data.bins(fit),
            tuple(class_sizes.balanced_weights),
            math.isqrt(design.width) if settings.trees else design.width,
            settings.max_depth or math.inf,
            settings.min_leaf_rows,
            resample,
            random_thresholds,
            data.coder.seed,
        )
        train_df = data.training_rows([design], "key", "fold")
        num_trees = settings.trees or 1
        root_sizes = (
            bootstrap_sizes[design.fold][:num_trees]
            if resample
            else np.tile(class_sizes, (num_trees, 1))
        )
        encoder = CombinationEncoder(design, grower.bins)
        max_task_rows = data.rows_per_task
        should_aggregate = (
            grower.max_depth > SHALLOW_DEPTH
            and encoder.size <= max_task_rows < class_sizes.total
        )
        max_samples = encoder.size if should_aggregate else root_sizes.sum(axis=1).max()
        top, pending = _grow_top_trees(
            train_df, design, grower, root_sizes, max_task_rows, max_samples
        )
        if not len(pending.node):
            return Forest(
                top,
                create_local_df(data.spark, [], _SUBTREE_SCHEMA),
                num_trees,
                settings.max_depth,
            )
        build_source = (
            _build_aggregated_subtrees if should_aggregate else _build_lazy_subtrees
        )
        source = build_source(train_df, design, grower, top, pending)
        return Forest(
            top,
            _build_subtree_table(source, top),
            num_trees,
            settings.max_depth,
            source,
            should_aggregate,
        )

    return fit_per_design(
        data, fits, lambda _, design_fits: [fit_forest(fit) for fit in design_fits]
    )


def score_forest_variants(
    rows: DataFrame, design: Design, variants: Sequence[Forest], count: int
) -> DataFrame:
    """Return ``key``, ``label`` and ``scores`` for several truncated ``variants`` of one forest.

    ``rows`` must be encoded and have unique keys; ``count`` is the approximate row count. A
    materialized patch that receives many rows is replicated across tasks. An unmaterialized one is
    built in the single task that scores it, which suits inputs up to the size of the training set.
    """
    if not variants[0].merged:
        return _score_in_subtrees(rows, design, variants, count)
    inputs_df = rows.select(
        "key", "label", struct(*get_input_columns([design])).alias("inputs")
    )
    examples_df = inputs_df.groupBy("inputs").agg(F.min("key").alias("example"))
    distinct_df = examples_df.selectExpr("example AS key", "0 AS label", "inputs.*")
    scored_df = _score_in_subtrees(distinct_df, design, variants, examples_df.count())
    score_lookup_df = examples_df.join(
        scored_df.selectExpr("key AS example", "scores"), "example"
    )
    return inputs_df.join(score_lookup_df, "inputs").select("key", "label", "scores")


def _score_in_subtrees(
    rows: DataFrame, design: Design, variants: Sequence[Forest], count: int
) -> DataFrame:
    """Score rows by cogrouping them with the subtrees they are routed to.

    A patch trained on aggregated rows receives every row, so it may be built in several tasks.
    """
    top = variants[0].top
    tree_counts = sorted({variant.trees for variant in variants})
    depths = sorted(
        {variant.depth for variant in variants}, key=lambda depth: depth or math.inf
    )
    source_df, get_nodes = variants[0].ungrown or SubtreeSource(
        variants[0].patches, _decode_nodes
    )
    rows_per_patch = np.minimum(np.bincount(top.patch, top.share), 1) * count
    if variants[0].ungrown and not variants[0].merged:
        rows_per_patch[_NO_SUBTREE + 1 :] = 0
    task_offsets = np.cumsum(
        [0, *(1 + rows_per_patch // rows_per_task(rows.sparkSession))]
    ).astype(int)
    offsets_col = array_literal(task_offsets.tolist(), "int")
    start = offsets_col[col("patch")]
    end = offsets_col[col("patch") + 1]
    routed_df = _send_to_patches(rows, RowCodec(design), top)
    routed_df = routed_df.withColumn(
        "task", (start + pmod(xxhash64("rows"), end - start)).cast("int")
    )
    replicated_df = source_df.withColumn("task", explode(sequence(start, end - 1)))

    def score_patch(row_blocks: pa.Table, patch: pa.Table) -> pa.Table:
        subtree_nodes = get_nodes(patch) if patch.num_rows else None
        return _sum_subtree_leaf_values(
            design, top, tree_counts, depths, row_blocks, subtree_nodes
        )

    def build_mean_expr(variant: Forest) -> str:
        sum_expr = f"if(tier <= {tree_counts.index(variant.trees)}, sum_{depths.index(variant.depth)}, 0)"
        return f"sum({sum_expr}) / {variant.trees}"

    sum_fields = ", ".join(f"sum_{i} double" for i in range(len(depths)))
    group_by_task = partial(task_per_group, number="task", groups=int(task_offsets[-1]))
    cogrouped = group_by_task(routed_df).cogroup(group_by_task(replicated_df))
    partial_sums_df = cogrouped.applyInArrow(
        score_patch, f"key long, label int, tier long, {sum_fields}"
    )
    # A row's partial sums are in different tasks, so map-side aggregation would only widen them.
    grouped = partial_sums_df.repartition("key").groupBy("key", "label")
    return grouped.agg(
        expr(f"array({', '.join(map(build_mean_expr, variants))}) AS scores")
    )


def _compute_bootstrap_sizes(data: TrainingData, trees: int) -> dict[int, np.ndarray]:
    """Return the class counts of each tree's bootstrap sample, keyed by held-out fold."""
    seed = data.coder.seed
    num_buckets = 2 * (1 + len(data.folds))

    def count_classes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        keys, labels, folds = (column.to_numpy() for column in batch.columns)
        tree_weights = (bootstrap_copies(seed, tree, keys) for tree in range(trees))
        bucket_ids = (2 * folds + labels).astype(np.intp) % num_buckets
        yield 0, np.array(
            [np.bincount(bucket_ids, weights, num_buckets) for weights in tree_weights]
        )

    sums = sum_per_model(data.coded.select("key", "label", "fold"), count_classes)[0]
    fold_counts = sums.reshape(trees, -1, 2).astype(np.int64)
    total_counts = fold_counts.sum(axis=1)
    return {NO_FOLD: total_counts} | {
        fold: total_counts - fold_counts[:, fold] for fold in data.folds
    }


def _grow_top_trees(
    rows: DataFrame,
    design: Design,
    grower: TreeBuilder,
    root_sizes: np.ndarray,
    max_task_rows: int,
    max_samples: int,
) -> tuple[TopTrees, FrontierNodes]:
    """Split until every frontier node fits in a task, then pack them into patches in tree order.

    A node contributes at most ``max_samples`` samples to its task, regardless of its row count.
    """
    tree_ids = np.arange(len(root_sizes))
    nodes = Nodes.leaves(tree_ids, 0, grower.delayed_share(*root_sizes.T))
    frontier = FrontierNodes(
        tree_ids,
        tree_hashes(grower.seed, tree_ids),
        *root_sizes.T,
        np.zeros_like(tree_ids),
    )
    frontier = frontier.take(grower.may_split(nodes, frontier))
    small_nodes = []
    is_top_only = (
        grower.max_depth <= SHALLOW_DEPTH and (frontier.sizes > max_task_rows).any()
    )
    max_subtree_rows = 0 if is_top_only else max_task_rows
    if (np.minimum(frontier.sizes, max_samples) > max_subtree_rows).any():
        with cached_blocks(
            rows, [RowCodec(design, grower.bins)], _extract_keys
        ) as blocks_df:
            while (is_large := frontier.sizes > max_subtree_rows).any():
                small_nodes.append(frontier.take(~is_large))
                large_nodes = frontier.take(is_large)
                splits = _find_best_splits(
                    blocks_df, design, grower, nodes, large_nodes
                )
                nodes, num_used = nodes.extended(2 * len(splits.at)), nodes.size
                frontier, _ = grower.apply(nodes, num_used, large_nodes, splits)

    pending = FrontierNodes(*map(np.concatenate, zip(frontier, *small_nodes)))
    pending = pending.take(np.lexsort((pending.node, nodes.tree[pending.node])))
    patch_ids = np.full(nodes.size, _NO_SUBTREE, np.int32)
    row_fractions = (nodes.left == LEAF).astype(float)
    sample_counts = np.minimum(pending.sizes, max_samples)
    patch_ids[pending.node] = (
        1 + (sample_counts.cumsum() - sample_counts) // max_task_rows
    )
    row_fractions[pending.node] = pending.sizes / max(root_sizes.sum(axis=1).mean(), 1)
    return TopTrees(nodes, patch_ids, row_fractions), pending.take(
        np.argsort(pending.node)
    )


def _extract_keys(_number: int, _binned: BinnedRows, batch: Batch) -> np.ndarray:
    return batch["key"].to_numpy()


def _find_best_splits(
    blocks_df: DataFrame,
    design: Design,
    grower: TreeBuilder,
    nodes: Nodes,
    leaves: FrontierNodes,
) -> Splits:
    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = (
            pa.record_batch(histogram._asdict())
            for histogram in iter_block_histograms(batches)
        )
        return coalesce_batches(histograms, _HISTOGRAM_BATCH_SIZE)

    def iter_block_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[SplitHistograms]:
        codecs = [RowCodec(design, grower.bins)]
        for _, binned, labels, key_bytes in (
            block for batch in batches for block in decode_blocks(batch, codecs)
        ):
            histogram_input = grower.lay_out(binned)
            keys = np.frombuffer(key_bytes, np.int64)
            for samples in _generate_samples(
                grower, nodes, leaves.node, binned, keys, labels
            ):
                if len(samples.at):
                    yield _build_tree_histograms(
                        grower, nodes, leaves, histogram_input, samples
                    )

    def choose_splits(histograms: pa.Table) -> pa.Table:
        return pa.table(
            grower.choose(
                leaves, _arrow_to_namedtuple(SplitHistograms, histograms.sort_by("bin"))
            )._asdict()
        )

    grouped_by_bin = blocks_df.mapInArrow(
        compute_histograms, _HISTOGRAM_SCHEMA
    ).groupBy("at", "bin")
    totals_df = grouped_by_bin.agg(
        *(F.sum(name).alias(name) for name in ("on_time", "late"))
    )
    return _arrow_to_namedtuple(
        Splits,
        totals_df.groupBy("at")
        .applyInArrow(choose_splits, _SPLIT_SCHEMA)
        .toArrow()
        .sort_by("at"),
    )


def _build_tree_histograms(
    grower: TreeBuilder,
    nodes: Nodes,
    leaves: FrontierNodes,
    rows: HistogramInput,
    samples: Samples,
) -> SplitHistograms:
    """Build the histograms for one tree's samples, skipping other trees' nodes to limit the cost."""
    tree_ids = nodes.tree.take(leaves.node)
    in_tree = tree_ids == tree_ids[samples.at[0]]
    reindexed = samples._replace(at=(in_tree.cumsum() - 1).take(samples.at))
    histograms = grower.tally(
        leaves.take(in_tree), rows, reindexed.by_node(in_tree.sum())
    )
    return histograms._replace(at=np.flatnonzero(in_tree).take(histograms.at))


def _build_lazy_subtrees(
    rows: DataFrame,
    design: Design,
    grower: TreeBuilder,
    top: TopTrees,
    waiting: FrontierNodes,
) -> SubtreeSource:
    codec = RowCodec(design, grower.bins, keyed=grower.resample)

    def grow_subtrees(row_blocks: pa.Table) -> Nodes:
        warm_up_allocator()
        leaves = waiting.take(top.patch[waiting.node] == row_blocks["patch"][0].as_py())
        binned, keys, labels = codec.unpack(row_blocks["rows"])
        samples_per_tree = _generate_samples(
            grower, top.nodes, leaves.node, binned, keys, labels
        )
        samples = Samples(*map(np.concatenate, zip(*samples_per_tree)))
        reindexed = leaves._replace(node=np.arange(len(leaves.node)))
        return grower.grow(top.nodes.take(leaves.node), reindexed, binned, samples)

    routed_df = _send_to_patches(
        rows, codec, top, grower.seed if grower.resample else None
    )
    return SubtreeSource(routed_df.filter(f"patch != {_NO_SUBTREE}"), grow_subtrees)


def _build_aggregated_subtrees(
    rows: DataFrame,
    design: Design,
    grower: TreeBuilder,
    top: TopTrees,
    waiting: FrontierNodes,
) -> SubtreeSource:
    """Return a source that builds whole trees from per-tree counts of each bin combination."""
    encoder = CombinationEncoder(design, grower.bins)

    def aggregate_samples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        for chunk in coalesce_batches(batches, BLOCK_ROWS):
            keys = chunk["key"].to_numpy()
            combination_ids = chunk["combination"].to_numpy()
            combination_ids, inverse = np.unique(combination_ids, return_inverse=True)
            for tree in waiting.node:
                weights = (
                    bootstrap_copies(grower.seed, tree, keys)
                    if grower.resample
                    else None
                )
                counts = np.bincount(inverse, weights).astype(np.int64)
                samples = np.column_stack(
                    [np.full_like(combination_ids, tree), combination_ids, counts]
                )
                packed = samples[counts > 0].tobytes()
                yield pa.record_batch({"patch": top.patch[[tree]], "samples": [packed]})

    def grow_trees(sample_blocks: pa.Table) -> Nodes:
        warm_up_allocator()
        roots = waiting.take(
            top.patch[waiting.node] == sample_blocks["patch"][0].as_py()
        )
        packed = b"".join(sample_blocks["samples"].to_pylist())
        tree_ids, combination_ids, counts = (
            np.frombuffer(packed, np.int64).reshape(-1, 3).T
        )
        binned, labels = encoder.unpack(combination_ids)
        root_indices = roots.node.searchsorted(tree_ids)
        samples = Samples(np.arange(binned.rows), root_indices, 2 * counts + labels)
        reindexed = roots._replace(node=np.arange(len(roots.node)))
        return grower.grow(top.nodes.take(roots.node), reindexed, binned, samples)

    # Sorting co-locates duplicate rows, while still spreading a skewed combination across tasks.
    sorted_df = encoder.of_rows(rows).orderBy("combination", "key")
    return SubtreeSource(
        sorted_df.mapInArrow(aggregate_samples, "patch int, samples binary"), grow_trees
    )


def _build_subtree_table(source: SubtreeSource, top: TopTrees) -> DataFrame:
    """Return one row per patch, with its nodes stored in array columns."""
    source_df, get_nodes = source

    def build_patch_row(group: pa.Table) -> pa.Table:
        columns = {
            name: [column] for name, column in get_nodes(group)._asdict().items()
        }
        return pa.table({"patch": group["patch"][:1], **columns})

    return task_per_group(source_df, "patch", int(top.patch.max())).applyInArrow(
        build_patch_row, _SUBTREE_SCHEMA
    )


def _decode_nodes(patch: pa.Table) -> Nodes:
    return Nodes(*(patch[name][0].values.to_numpy() for name in Nodes._fields))


def _send_to_patches(
    rows: DataFrame,
    row_format: RowCodec,
    top: TopTrees,
    resample_seed: int | None = None,
) -> DataFrame:
    """Pack ``rows`` into blocks, emitting each row once per ``patch`` it reaches in any tree.

    If ``resample_seed`` is set, a row is routed only through trees whose bootstrap sample has it.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        roots = np.flatnonzero(top.nodes.level == 0)
        for batch in batches:
            (matrix, records), num_rows = row_format.pack(batch), batch.num_rows
            router, patch_offsets = (
                BitmapRouter(top.nodes, matrix),
                top.patch.astype(np.intp) * num_rows,
            )
            pairs = np.ravel(
                [
                    router.look_up(root, patch_offsets) + np.arange(num_rows)
                    for root in roots
                ]
            )
            if resample_seed is not None:
                get_weights = partial(
                    bootstrap_copies, resample_seed, keys=batch["key"].to_numpy()
                )
                pairs = pairs.compress(
                    np.ravel([get_weights(root) > 0 for root in roots])
                )
            pairs.sort()
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            for start in range(0, len(pairs), _SHUFFLE_BATCH_ROWS):
                patch_ids, row_indices = np.divmod(
                    pairs[start : start + _SHUFFLE_BATCH_ROWS], num_rows
                )
                last_indices = np.flatnonzero(np.diff(patch_ids, append=-1))
                blocks = to_binary_segments(records.take(row_indices), last_indices + 1)
                yield pa.record_batch(
                    {"patch": patch_ids[last_indices].astype(np.int32), "rows": blocks}
                )

    projected_df = rows.select("key", "label", *get_input_columns([row_format.design]))
    return projected_df.mapInArrow(route_batches, "patch int, rows binary")


def _route_to_leaves(
    nodes: Nodes, leaves: np.ndarray, matrix: SlotMatrix | BinnedRows
) -> Iterator[tuple]:
    """Yield each tree's ID, the rows that reach one of ``leaves``, and their indices in ``leaves``."""
    router = BitmapRouter(nodes, matrix)
    node_to_leaf = np.full(nodes.size, -1)
    node_to_leaf[leaves] = np.arange(len(leaves))
    for tree in np.unique(nodes.tree[leaves]):
        leaf_indices = router.look_up(tree, node_to_leaf)
        rows = np.flatnonzero(leaf_indices >= 0)
        yield tree, rows, leaf_indices[rows]


def _generate_samples(
    grower: TreeBuilder,
    nodes: Nodes,
    leaves: np.ndarray,
    matrix: SlotMatrix | BinnedRows,
    keys: np.ndarray,
    labels: np.ndarray,
) -> Iterator[Samples]:
    for tree, rows, leaf_indices in _route_to_leaves(nodes, leaves, matrix):
        weights = 1
        if grower.resample:
            weights = bootstrap_copies(grower.seed, tree, keys.take(rows))
            in_bag = np.flatnonzero(weights > 0)
            rows = rows.take(in_bag)
            leaf_indices = leaf_indices.take(in_bag)
            weights = weights.take(in_bag)
        yield Samples(rows, leaf_indices, 2 * weights + labels.take(rows))


def _sum_subtree_leaf_values(
    design: Design,
    top: TopTrees,
    tree_counts: Sequence[int],
    depths: Sequence[int | None],
    row_blocks: pa.Table,
    subtree_nodes: Nodes | None,
) -> pa.Table:
    """Sum leaf values per row, ``tier`` and depth, over the trees that route the row to this patch.

    ``tree_counts`` is ascending; tier i holds the trees that entry i adds to the previous entry.
    """
    (matrix, keys, labels), nodes = (
        RowCodec(design).unpack(row_blocks["rows"]),
        top.nodes,
    )
    nonempty_buckets = np.empty(0, np.intp)
    sums = [np.empty(0)] * len(depths)
    if matrix.rows:
        leaves = top.leaves_of(row_blocks["patch"][0].as_py())
        if subtree_nodes:
            nodes = Nodes.joined([top.nodes, subtree_nodes])
            for column in nodes:
                column[leaves] = column[top.nodes.size :][: len(leaves)]
        tree_ids, rows_per_tree, leaf_indices = zip(
            *_route_to_leaves(top.nodes, leaves, matrix)
        )
        rows = np.concatenate(rows_per_tree)
        roots = np.repeat(tree_ids, [*map(len, rows_per_tree)])
        bucket_ids = (
            np.searchsorted(tree_counts, roots, side="right") * matrix.rows + rows
        )
        nonempty_buckets = np.flatnonzero(np.bincount(bucket_ids))
        entry_nodes = leaves.take(np.concatenate(leaf_indices))
        current_nodes = roots
        for i, depth in enumerate(depths):
            # The top-tree path is already known, so skip to the subtree root if the depth allows.
            entry_levels = nodes.level.take(entry_nodes)
            can_skip = (nodes.level.take(current_nodes) < entry_levels) & (
                entry_levels <= (depth or np.inf)
            )
            current_nodes = nodes.descend(
                matrix, rows, np.where(can_skip, entry_nodes, current_nodes), depth
            )
            values = (
                np.rint(nodes.value.take(current_nodes) / _QUANTIZATION_STEP)
                * _QUANTIZATION_STEP
            )
            sums[i] = np.bincount(bucket_ids, values).take(nonempty_buckets)
    tiers, rows = np.divmod(nonempty_buckets, matrix.rows)
    columns = {
        "key": keys.take(rows),
        "label": labels.take(rows).astype(np.int32),
        "tier": tiers,
    }
    return pa.table(columns | {f"sum_{i}": total for i, total in enumerate(sums)})


def _arrow_to_namedtuple(kind: type, table: pa.Table):
    return kind(*(table[name].to_numpy() for name in kind._fields))
