"""K-d tree sharding: shards are balanced by byte size, and each covers one bounding box of the metadata space.

All nodes of a level are split together, each along its widest dimension at its weighted median. The median is found by
iteratively refining histograms aggregated in the tasks, so the rows of a node or a hot key are never shuffled to a
single task. Only the tree, a few numbers per shard, is collected to the driver.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratemill.llm.corpus import (
    document_key,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from ratemill.llm.locators import ensure_parquet_scan, row_locator
from ratemill.operators.relational import salted_join
from ratemill.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16
TOLERANCE = 0.001

# A row's sort position along a dimension packs its coordinate, text hash and id hash, from high bits to low.
# Duplicate rows take consecutive positions.
_COORDINATE_BITS = 15
_TEXT_BITS = 24
_ID_BITS = 24
_MAX_COORDINATE = (1 << _COORDINATE_BITS) - 1
_MAX_POSITION = (1 << 63) - 1
_BINS_PER_PASS_BITS, _FEWEST_BINS_BITS = 14, 4
_BLOCK_BYTES = 16 << 20
_FEWEST_BLOCKS = 64
_BLOCK_ROW_BITS = 16


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes, including row overhead."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    tolerance: float = TOLERANCE,
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Add each row's `size`, `shard` and `slot` within the shard. Shards and slots are numbered consecutively from 0.

    Pass either `target_bytes` per shard or `n_shards`, which sets the target to an equal share of the corpus. Numeric
    dimensions keep their order; others are categorical and ordered by hash. A split may deviate from its median by half
    the largest document or half of `tolerance` times the target. Duplicate texts take their minimum value in each
    dimension and share a shard unless their combined size exceeds the largest document. Slots follow a deterministic
    pseudo-random order. The columns in `keep` are shuffled once; omit the text if only a manifest is needed.

    Null texts are treated as empty. Null or non-finite metadata sorts first unless a duplicate text has a valid value.
    Ties are broken by text and id, and rows that match on both are treated like any other duplicate texts.
    Documents are never split, so some shards stay empty if a document exceeds the target or there are too few rows.
    Existing `size`, `shard` and `slot` columns are overwritten. Empty input returns no rows.
    """
    if (
        (n_shards is None) == (target_bytes is None)
        or (n_shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive n_shards or target_bytes, but not both"
        )
    scan = ensure_parquet_scan(docs)
    value_cols = [f"value{axis}" for axis in range(len(dimensions))]
    points = scan.select(
        row_locator(scan).alias("locator"),
        stored_size().alias("size"),
        document_key()["text_hash"].alias("text_hash"),
        F.xxhash64(document_key()).alias("row_hash"),
        *(
            _dimension_to_numeric(scan, dimension).alias(name)
            for dimension, name in zip(dimensions, value_cols)
        ),
    )
    points = materialize(_group_duplicate_texts(materialize(points), value_cols))
    extents = (F.array(F.min(name), F.max(name)) for name in value_cols)
    total_bytes, max_doc_bytes, *ranges = points.agg(
        F.sum("size"), F.max("size"), *extents
    ).first()
    total_bytes = total_bytes or 0
    max_doc_bytes = max_doc_bytes or 0
    n_shards = n_shards or max(ceil(total_bytes / target_bytes), 1)

    points = points.withColumn(
        "point", F.array(*map(_grid_coordinate, value_cols, ranges))
    )
    tree = _PartitionTree(
        n_shards, len(value_cols), tolerance * total_bytes / n_shards, max_doc_bytes
    )
    for _ in range((n_shards - 1).bit_length()):
        tree.split_leaves(points)

    n_blocks = max(ceil(total_bytes / n_shards / _BLOCK_BYTES), _FEWEST_BLOCKS)
    assigned = _assign_slots(
        points.withColumns(
            {"shard": tree.shard(), "block": F.pmod("row_hash", F.lit(n_blocks))}
        )
    )
    joined = pack_columns(scan, keep, locator=row_locator(scan)).join(
        assigned.select("locator", "size", "shard", "slot"), "locator"
    )
    return unpack_columns(joined, "size", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Reading a shard's files in name order gives slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _group_duplicate_texts(points: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Set `value_cols` to their minimum per text, and add a zero-based `repeat` index per id and text.

    Duplicates are numbered per file block to avoid sending them all to one task.
    """
    points = points.withColumn(
        "block",
        F.xxhash64("locator.file", F.shiftright("locator.row", _BLOCK_ROW_BITS)),
    )
    values_differ = F.expr(
        " or ".join(
            f"min({v}) < max({v}) or count({v}) between 1 and count(*) - 1"
            for v in value_cols
        )
    )
    min_values = F.when(
        values_differ, F.struct(*(F.min(name).alias(name) for name in value_cols))
    )
    overrides = materialize(
        points.groupBy("text_hash").agg(min_values.alias("lowest")).dropna()
    )
    offsets = _block_offsets(points, "row_hash").filter("offset > 0")
    index_in_block = (
        F.row_number().over(
            Window.partitionBy("row_hash", "block").orderBy("locator.row")
        )
        - 1
    )
    return (
        salted_join(points, overrides, ["text_hash"], ["locator"], "left")
        .withColumns({name: F.coalesce(f"lowest.{name}", name) for name in value_cols})
        .join(offsets, ["row_hash", "block"], "left")
        .withColumn("repeat", F.zeroifnull("offset") + index_in_block)
        .drop("lowest", "block", "offset")
    )


def _block_offsets(df: DataFrame, group_col: str) -> DataFrame:
    """Return the `offset` of each `block` in a group: the number of the group's rows in preceding blocks."""
    preceding_rows = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("block")
    ) - F.col("count")
    return (
        df.groupBy(group_col, "block")
        .count()
        .select(group_col, "block", preceding_rows.alias("offset"))
    )


def _dimension_to_numeric(docs: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))


def _grid_coordinate(value: str, extent: list[float | None]) -> Column:
    """Min-max scale a column to an integer grid so that widths are comparable across dimensions."""
    low, high = (bound / 2 if bound else 0.0 for bound in extent)
    normalized = (F.col(value) / 2 - low) / (high - low or 1.0)
    return F.coalesce(F.floor(normalized * (_MAX_COORDINATE - 1)) + 1, F.lit(0))


def _array_literal(values: Sequence[int], element_type: str = "bigint") -> Column:
    """Build an array that is a single literal in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _sort_position(axis: Column) -> Column:
    high_bits = F.shiftleft(F.col("point")[axis], _TEXT_BITS) + F.shiftrightunsigned(
        "text_hash", 64 - _TEXT_BITS
    )
    low_bits = (F.shiftrightunsigned("row_hash", 64 - _ID_BITS) + F.col("repeat")) % (
        1 << _ID_BITS
    )
    return F.shiftleft(high_bits, _ID_BITS) + low_bits


@dataclass
class _MedianSearch:
    """Search state for a node's split point: the position in [`low`, `high`] where cumulative bytes reach `missing`."""

    missing: float = 0.0
    low: int = 0
    high: int = _MAX_POSITION
    cut: int | None = None

    def bin_shift(self, bin_bits: int) -> int:
        """Return how many trailing bits a bin spans. Duplicate texts get their own bin before they can be split."""
        differing_bits = (self.low ^ self.high).bit_length()
        return max(
            differing_bits - bin_bits, _ID_BITS if differing_bits > _ID_BITS else 0
        )

    def narrow(
        self,
        bins: list[tuple[int, int, int]],
        tolerance_bytes: float,
        max_doc_bytes: int,
    ) -> None:
        """Narrow to the bin (low, high, bytes) containing the median. Split at its nearer edge if it can stay whole."""
        lows, highs, weights = zip(*sorted(bins))
        cumulative_weights = list(accumulate(weights))
        bin_idx = bisect_left(
            cumulative_weights, self.missing, hi=len(cumulative_weights) - 1
        )
        self.low, self.high, weight = lows[bin_idx], highs[bin_idx], weights[bin_idx]
        self.missing -= cumulative_weights[bin_idx] - weight
        is_small_text_group = (
            self.low >> _ID_BITS == self.high >> _ID_BITS and weight <= max_doc_bytes
        )
        if self.low == self.high or weight <= tolerance_bytes or is_small_text_group:
            self.cut = self.high if 2 * self.missing >= weight else self.low - 1


class _PartitionTree:
    """A complete binary tree in heap order: node n has children 2n and 2n + 1, and node 0 is unused.

    Shards are divided evenly among the nodes of a level. A node with a single shard routes all its rows to one child.
    """

    def __init__(
        self, n_shards: int, n_axes: int, tolerance_bytes: float, max_doc_bytes: int
    ):
        self.n_shards = n_shards
        self.n_axes = n_axes
        self.slack = tolerance_bytes
        self.largest = max_doc_bytes
        self.axes, self.cuts, self.depth = [0], [0], 0

    def leaf(self) -> Column:
        """Return each row's zero-based leaf index. Traversal is one `aggregate`, so the plan doesn't grow with depth."""
        axes = _array_literal(self.axes, "int")
        split_points = _array_literal(self.cuts)

        def descend(node: Column, _: Column) -> Column:
            return 2 * node + (_sort_position(axes[node]) > split_points[node]).cast(
                "int"
            )

        return F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(1), descend) - (
            1 << self.depth
        )

    def shard(self) -> Column:
        shards = [
            self._first_shard(leaf, self.depth) for leaf in range(1 << self.depth)
        ]
        return F.coalesce(_array_literal(shards, "int")[self.leaf()], F.lit(0))

    def split_leaves(self, points: DataFrame) -> None:
        """Add a level by splitting every leaf along its widest dimension."""
        points = points.withColumn("leaf", self.leaf())
        axes = [0] * (1 << self.depth)
        searches = [_MedianSearch(cut=_MAX_POSITION) for _ in axes]
        extents = (
            F.array(F.min(F.col("point")[axis]), F.max(F.col("point")[axis]))
            for axis in range(self.n_axes)
        )
        for leaf, weight, *ranges in (
            points.groupBy("leaf").agg(F.sum("size"), *extents).collect()
        ):
            first, middle, end = (
                self._first_shard(2 * leaf + step, self.depth + 1) for step in range(3)
            )
            widths = [high - low for low, high in ranges]
            axes[leaf] = widths.index(max(widths))
            (low, high), bits = ranges[axes[leaf]], _TEXT_BITS + _ID_BITS
            if middle == first:
                searches[leaf].cut = -1
            elif middle < end:
                searches[leaf] = _MedianSearch(
                    weight * (middle - first) / (end - first),
                    low << bits,
                    (high + 1 << bits) - 1,
                )
        positions = points.withColumn(
            "position", _sort_position(_array_literal(axes, "int")[F.col("leaf")])
        )
        while any(search.cut is None for search in searches):
            self._narrow(positions, searches)
        self.axes += axes
        self.cuts += [search.cut for search in searches]
        self.depth += 1

    def _narrow(self, positions: DataFrame, searches: list[_MedianSearch]) -> None:
        """Narrow every active median search using byte histograms computed in a single pass."""
        n_active = sum(search.cut is None for search in searches)
        bin_bits = max(
            _BINS_PER_PASS_BITS - (n_active - 1).bit_length(), _FEWEST_BINS_BITS
        )
        leaf, position = F.col("leaf"), F.col("position")
        low = _array_literal([search.low for search in searches])[leaf]
        high = _array_literal(
            [search.high if search.cut is None else -1 for search in searches]
        )[leaf]
        shift = _array_literal(
            [search.bin_shift(bin_bits) for search in searches], "int"
        )[leaf]
        # Rows outside their leaf's range share one null bin. A filter would make Spark repeat the tree traversal.
        row_bin = F.when(
            position.between(low, high), F.call_function("shiftright", position, shift)
        )
        histogram = positions.groupBy(leaf, row_bin.alias("bin")).agg(
            F.min(position), F.max(position), F.sum("size")
        )
        bins_by_leaf = defaultdict(list)
        for leaf_idx, bin_idx, *stats in zip(
            *(column.to_pylist() for column in histogram.toArrow().columns)
        ):
            if bin_idx is not None:
                bins_by_leaf[leaf_idx].append(stats)
        for leaf_idx, bins in bins_by_leaf.items():
            searches[leaf_idx].narrow(bins, self.slack, self.largest)

    def _first_shard(self, node_idx: int, level: int) -> int:
        """Return the first shard of node `node_idx` within `level`. Its range ends at the next node's first shard."""
        return -(-node_idx * self.n_shards >> level)


def _assign_slots(points: DataFrame) -> DataFrame:
    """Number each shard's rows block by block, so that no task has to hold a whole shard.

    Duplicate rows, such as a document's epochs in a mix, are spread across their block to avoid consecutive reads.
    """
    block_window = Window.partitionBy("shard", "block").orderBy(
        F.xxhash64("row_hash", "repeat"), "row_hash"
    )
    with_offsets = points.join(_block_offsets(points, "shard"), ["shard", "block"])
    return with_offsets.withColumn(
        "slot", F.col("offset") + F.row_number().over(block_window) - 1
    )
