"""Exact top-k inner-product search that prunes candidates using per-segment summary statistics.

Over a segment of w components, an inner product differs from w times the product of the two means by at most w times
the product of the two standard deviations (by Cauchy-Schwarz). Summing over all segments gives lower and upper bounds
on the score. Candidate pairs are pruned with progressively narrower segments, and only the rest are scored exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Vectors are zero-padded to a multiple of the first width, and each width divides the previous one.
SEGMENT_WIDTHS = (32, 8, 2)
SUMMARY_COLUMNS = [
    f"{statistic}_{width}"
    for width in SEGMENT_WIDTHS
    for statistic in ("means", "deviations")
]

# Summaries are float32, so bounds are widened by this fraction of the product of the vector norms.
_ROUNDING_TOLERANCE = 1e-6
_FIRST_STRETCH, _STRETCH_GROWTH = 256, 4


def compute_segment_summaries(vectors: pa.Array) -> list[pa.Array]:
    """Compute the `SUMMARY_COLUMNS` for vectors of equal dimension."""
    matrix, columns = _to_matrix(vectors), []
    for width in SEGMENT_WIDTHS:
        segments = matrix.reshape(len(matrix), -1, width)
        offsets = np.arange(len(matrix) + 1) * segments.shape[1]
        for statistic in (np.mean, np.std):
            columns.append(
                pa.ListArray.from_arrays(
                    offsets, statistic(segments, axis=2).astype(np.float32).ravel()
                )
            )
    return columns


@dataclass(frozen=True)
class Vectors:
    """A block of integer vectors with their L2 norms, and their means and standard deviations by segment width."""

    components: np.ndarray
    lengths: np.ndarray
    means: dict[int, np.ndarray]
    deviations: dict[int, np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        """Build a block from an Arrow table with a `vector` column and its `SUMMARY_COLUMNS`."""

        def read_summaries(statistic: str) -> dict[int, np.ndarray]:
            return {
                w: _to_matrix(table[f"{statistic}_{w}"].combine_chunks()).astype(float)
                for w in SEGMENT_WIDTHS
            }

        components = _to_matrix(table["vector"].combine_chunks()).astype(np.int64)
        return cls(
            components,
            np.linalg.norm(components, axis=1),
            read_summaries("means"),
            read_summaries("deviations"),
        )

    def bounds(
        self, rows: np.ndarray, queries: "Vectors", query_idx: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the scores of `rows` against a query, using segments of one width."""
        centre = width * (self.means[width][rows] @ queries.means[width][query_idx])
        radius = width * (
            self.deviations[width][rows] @ queries.deviations[width][query_idx]
        )
        radius += _ROUNDING_TOLERANCE * queries.lengths[query_idx] * self.lengths[rows]
        return centre - radius, centre + radius

    def best(
        self,
        rows: np.ndarray,
        queries: "Vectors",
        query_idx: int,
        bands: Sequence[tuple[int, int]],
        k: int,
    ) -> np.ndarray:
        """Find the top `k` rows in each inclusive (min, max) score band. `rows` must hold ascending row indices.

        Returns the arrays (band index, row, score); ties go to the earlier row. Rows are searched in batches of
        increasing size, and each batch's results raise the minimum scores used to prune the next batch.
        """
        min_scores, max_scores = np.array(bands, np.int64).T[:, :, None]
        top_k = np.empty((3, 0), np.int64)
        start = 0
        end = _FIRST_STRETCH
        while start < len(rows):
            batch = rows[start:end]
            for width in SEGMENT_WIDTHS:
                lower, upper = self.bounds(batch, queries, query_idx, width)
                batch = batch[
                    ((upper >= min_scores) & (lower <= max_scores)).any(axis=0)
                ]
            candidates = np.concatenate([np.unique(top_k[1]), batch])
            scores = self.components[candidates] @ queries.components[query_idx]
            order = np.argsort(-scores, kind="stable")
            candidates = candidates[order]
            scores = scores[order]
            in_band = (scores >= min_scores) & (scores <= max_scores)
            ranks = in_band.cumsum(axis=1)
            band_idx, candidate_idx = np.nonzero(in_band & (ranks <= k))
            top_k = np.stack(
                [band_idx, candidates[candidate_idx], scores[candidate_idx]]
            )
            is_kth = ranks[band_idx, candidate_idx] == k
            min_scores[band_idx[is_kth], 0] = scores[candidate_idx[is_kth]]
            start, end = end, end * _STRETCH_GROWTH
        return top_k


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
