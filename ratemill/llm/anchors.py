"""Hamming-distance self-join of 64-bit fingerprints using anchor points (Afrati et al., ICDT 2014).

The anchors form a covering code of radius 1: the words whose set-bit positions XOR to zero, i.e. the Hamming code of
length 63 with one free bit. Each fingerprint is at most one bit flip from its *home* anchor and probes every anchor
within distance 1 + d. Two fingerprints within distance d can therefore be matched at either one's home anchor. No
anchor is home to more than 64 fingerprints, regardless of the data distribution.

For d = 2 a fingerprint probes about 680 anchors. Anchors with the same bit prefix form a *cell*; a fingerprint is
shuffled once per cell it probes (38 times for an 8-bit prefix) and replicated to the cell's anchors within the task.
Only fingerprints whose home anchor is in a skewed cell are repartitioned into finer cells and self-joined again.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.components import EDGE_SCHEMA, contract_to_stars
from ratemill.llm.corpus import ragged_ranges
from ratemill.operators.relational import salted_join, union_all
from ratemill.sources.scratch import materialize, materialize_with_metrics

COVERING_RADIUS = 1
MAX_DISTANCE = 3
CELL_WIDTHS = range(8, 59, 2)
_CELL_WIDTH_STEP = 6
MAX_FINGERPRINTS_PER_CELL = 16_384
_PROBE_BATCH_SIZE = 500_000
_SYNDROME_BITS = 6
_PARITY_CHECKS = [
    sum(1 << pos for pos in range(64) if pos >> check & 1)
    for check in range(_SYNDROME_BITS)
]


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the XOR of each word's set-bit positions: zero for anchors, otherwise the position of the bit to flip."""
    syndromes = np.zeros(len(words), np.uint64)
    for check, mask in enumerate(_PARITY_CHECKS):
        syndromes |= (np.bitwise_count(words & np.uint64(mask)) & 1) << check
    return syndromes


def compute_home_anchors(words: np.ndarray) -> np.ndarray:
    syndromes = compute_syndromes(words)
    return words ^ ((syndromes > 0).astype(np.uint64) << syndromes)


def home_cell_id(cell_bits: int) -> Column:
    """Return the leading `cell_bits` bits of the home anchor of each `fingerprint`."""
    parities = (
        f"(bit_count(fingerprint & {np.uint64(mask).view(np.int64)}L) & 1)"
        for mask in _PARITY_CHECKS
    )
    syndrome = " + ".join(
        f"shiftleft({parity}, {check})" for check, parity in enumerate(parities)
    )
    return F.expr(
        f"shiftrightunsigned(fingerprint ^ shiftleft(1L, {syndrome}), {64 - cell_bits})"
    )


class AnchorCellIndex:
    """Index of the bit-flip masks that map a fingerprint to the anchors it probes, keyed by syndrome and cell delta."""

    def __init__(self, max_distance: int, cell_bits: int):
        self.max_distance = max_distance
        self.shift = 64 - cell_bits
        bits = [1 << pos for pos in range(64)]
        flip_counts = range(COVERING_RADIUS + max_distance + 1)
        flip_masks = np.array(
            [
                sum(combo)
                for count in flip_counts
                for combo in combinations(bits, count)
            ],
            np.uint64,
        )
        # A mask maps a word to an anchor if and only if the word and the mask have the same syndrome.
        routing_keys = self._routes(flip_masks >> self.shift, flip_masks)
        order = np.argsort(routing_keys)
        self.flips = flip_masks[order]
        self.routes = routing_keys[order]

    @staticmethod
    def _routes(cell_deltas: np.ndarray, words: np.ndarray) -> np.ndarray:
        return compute_syndromes(words) << (64 - _SYNDROME_BITS) | cell_deltas

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each batch's fingerprints to the cells they probe, with one row per cell and salt (`share`)."""
        routing_keys = np.unique(self.routes)
        route_syndromes, cell_deltas = np.divmod(
            routing_keys, np.uint64(1 << (64 - _SYNDROME_BITS))
        )
        for batch in batches:
            words = batch["fingerprint"].to_numpy().view(np.uint64)
            word_idx, route_idx = _find_matching_indices(
                route_syndromes, compute_syndromes(words)
            )
            cells = (words[word_idx] >> self.shift ^ cell_deltas[route_idx]).view(
                np.int64
            )
            salts = batch["share"].to_numpy()[word_idx]
            order = np.lexsort((salts, cells))
            cells, salts = cells[order], salts[order]
            offsets = np.flatnonzero(
                np.diff(cells, prepend=-1) | np.diff(salts, prepend=-1)
            )
            probes = pa.ListArray.from_arrays(
                np.append(offsets, len(order)), words[word_idx[order]].view(np.int64)
            )
            yield pa.record_batch(
                {"cell": cells[offsets], "share": salts[offsets], "visitors": probes}
            )

    def compare(self, probe_table: pa.Table, build_table: pa.Table) -> pa.Table:
        """Match probe fingerprints against those with a home anchor in one cell, and return star-contracted edges."""
        if not (len(probe_table) and len(build_table)):
            return pa.table(contract_to_stars(*np.empty((2, 0), np.int64)))
        cell = np.uint64(build_table["cell"][0].as_py())
        probe_words = (
            probe_table["visitors"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint64)
        )
        build_words = build_table["fingerprint"].to_numpy().view(np.uint64)
        build_words = build_words[np.argsort(compute_home_anchors(build_words))]
        home_anchors = compute_home_anchors(build_words)
        edges = []
        batch_size = _PROBE_BATCH_SIZE * 64 // len(self.flips)
        for start in range(0, len(probe_words), batch_size):
            probes = probe_words[start : start + batch_size]
            probe_idx, flip_idx = _find_matching_indices(
                self.routes, self._routes(probes >> self.shift ^ cell, probes)
            )
            match_idx, build_idx = _find_matching_indices(
                home_anchors, probes[probe_idx] ^ self.flips[flip_idx]
            )
            pairs = np.stack([probes[probe_idx[match_idx]], build_words[build_idx]])
            edges.append(
                pairs[
                    :,
                    np.isin(
                        np.bitwise_count(pairs[0] ^ pairs[1]),
                        range(1, self.max_distance + 1),
                    ),
                ]
            )
        return pa.table(
            contract_to_stars(*np.concatenate(edges, axis=1).astype(np.int64))
        )


def _find_matching_indices(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices (in `keys`, in `sorted_keys`) of all matches. `sorted_keys` must be sorted and non-empty."""
    starts = np.searchsorted(sorted_keys, keys)
    matched = np.flatnonzero(sorted_keys.take(starts, mode="clip") == keys)
    match_idx, sorted_idx = ragged_ranges(
        starts[matched], np.searchsorted(sorted_keys, keys[matched], "right")
    )
    return matched[match_idx], sorted_idx


def link_similar_fingerprints(
    distinct_df: DataFrame,
    max_distance: int,
    homes_per_cell: int = MAX_FINGERPRINTS_PER_CELL,
) -> DataFrame:
    """Return edges (`node`, `parent`) connecting exactly the fingerprints that match transitively at `max_distance`.

    A cell is skewed if it is home to more than `homes_per_cell` fingerprints. Fingerprints from skewed cells are
    matched with all others at the others' home anchors, and with each other in finer cells. This bounds the work per
    task without changing the connected components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    pending_df, n_rows, edge_dfs = distinct_df, distinct_df.count(), []
    width = next(
        (bits for bits in CELL_WIDTHS if 2 * n_rows <= homes_per_cell << bits),
        CELL_WIDTHS[-1],
    )
    while n_rows or not edge_dfs:
        assigned_df = pending_df.select(
            "fingerprint",
            home_cell_id(width).alias("cell"),
            F.lit(0).cast("long").alias("share"),
        )
        is_skewed = (F.col("count") > homes_per_cell) & F.lit(width < CELL_WIDTHS[-1])
        skewed_df, metrics = materialize_with_metrics(
            assigned_df.groupBy("cell").count().filter(is_skewed), "sum(count) as n"
        )
        if metrics["n"]:
            salt = F.zeroifnull(
                F.pmod(
                    F.xxhash64("fingerprint"), F.ceil(F.col("count") / homes_per_cell)
                )
                + 1
            )
            joined_df = salted_join(
                assigned_df, skewed_df, ["cell"], ["fingerprint"], "left"
            )
            assigned_df = materialize(joined_df.withColumn("share", salt).drop("count"))
        if metrics["n"] != n_rows:
            edge_dfs.append(_meet(assigned_df, AnchorCellIndex(max_distance, width)))
        pending_df, n_rows, width = (
            assigned_df.filter("share > 0"),
            metrics["n"],
            min(width + _CELL_WIDTH_STEP, CELL_WIDTHS[-1]),
        )
    return union_all(edge_dfs)


def _meet(placed: DataFrame, cells: AnchorCellIndex) -> DataFrame:
    """Return edges for fingerprints in non-skewed cells (`share` = 0). Rows from skewed cells probe them per salt."""

    def generate_probes(df: DataFrame) -> DataFrame:
        return df.drop("cell").mapInArrow(
            cells.deal, "cell bigint, share bigint, visitors array<bigint>"
        )

    unsalted_df = placed.filter("share = 0")
    salted_keys_df = (
        generate_probes(placed.filter("share > 0")).select("cell", "share").distinct()
    )
    build_side = unsalted_df.unionByName(
        unsalted_df.drop("share").join(salted_keys_df, "cell")
    )
    # Cells are small but CPU-intensive, so set an explicit partition count to prevent AQE from coalescing partitions.
    n_partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["cell", "share"]
    probe_side, build_side = (
        df.repartition(n_partitions, *keys).groupBy(*keys)
        for df in (generate_probes(placed), build_side)
    )
    return probe_side.cogroup(build_side).applyInArrow(
        lambda left, right: cells.compare(left, right), EDGE_SCHEMA
    )
