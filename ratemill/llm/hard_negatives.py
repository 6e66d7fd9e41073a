"""Hard negative mining for contrastive training: find rows of other labels that score close to an anchor's positives.

Vectors are materialized once with their segment summaries. Each anchor block is then paired with each row block, and
each such tile emits only its local top k, first for the positives and then for the negatives. The search is exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.segments import (
    SEGMENT_WIDTHS,
    SUMMARY_COLUMNS,
    Vectors,
    compute_segment_summaries,
)
from ratemill.operators.relational import top_n_per_group
from ratemill.sources.scratch import materialize

# An inner product never exceeds the larger of the two squared norms, so below this limit all scores fit in 64 bits.
SQUARED_NORM_LIMIT = 1 << 62

_HITS_SCHEMA = (
    "anchor bigint, anchor_id bigint, band int, row bigint, vec_id bigint, score bigint"
)


@dataclass(frozen=True)
class MiningConfig:
    """Keep the top `positives` per anchor and, for each, the top `negatives` within a percentage band of its score.

    A component x is quantized to floor(`scale` * x). `block_components` bounds task memory and doesn't affect results.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: int = 256
    block_components: int = 1 << 21

    def __post_init__(self):
        if not 0 <= self.lowest_percent <= self.highest_percent <= 100:
            raise ValueError("The band must lie between 0 and 100 percent")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return triplets: `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score`, `negative_score`.

    `embeddings` has `vec_id`, an `embedding` array and an integer `label`; other columns are only used by `is_anchor`.
    Scores are exact integer inner products, with ties broken by ascending id, nulls last. Rows with a null label or
    vector, a null or non-finite component, or a squared norm of `SQUARED_NORM_LIMIT` or more are excluded. Short and
    empty vectors are zero-padded. Duplicate rows and ids are treated as separate rows, so a duplicate of an anchor is
    one of its positives. An anchor without positives produces no rows, and neither does an empty input.
    """
    index = SegmentIndex(embeddings, is_anchor, config)
    anchors = index.rows.filter("is_anchor")
    full_range_bands = F.array(
        F.array(F.lit(-SQUARED_NORM_LIMIT), F.lit(SQUARED_NORM_LIMIT))
    )
    positives = index.search(
        anchors.withColumn("bands", full_range_bands), np.equal, config.positives
    )
    positives = materialize(
        positives.selectExpr(
            "anchor",
            "place - 1 as band",
            "vec_id as positive_id",
            "score as positive_score",
        )
    )

    def score_bound(rounding_fn: str, percent: int) -> Column:
        return F.expr(f"bigint({rounding_fn}(positive_score * ({percent} * 0.01BD)))")

    bounds = F.array(
        score_bound("ceil", config.lowest_percent),
        score_bound("floor", config.highest_percent),
    ).alias("limits")
    bands = positives.groupBy(F.col("anchor").alias("row")).agg(
        F.sort_array(F.collect_list(F.struct("band", bounds)))["limits"].alias("bands")
    )
    negatives = index.search(anchors.join(bands, "row"), np.not_equal, config.negatives)
    return (
        negatives.withColumnsRenamed(
            {"place": "rank", "vec_id": "negative_id", "score": "negative_score"}
        )
        .join(positives, ["anchor", "band"])
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


class SegmentIndex:
    """Valid embeddings materialized as `rows`, each with a unique `row` id, a quantized vector and its summaries."""

    def __init__(self, embeddings: DataFrame, is_anchor: Column, config: MiningConfig):
        scaled = F.transform(
            "embedding", lambda component: component.cast("double") * config.scale
        )
        squared_norm = F.aggregate(
            scaled, F.lit(0.0), lambda acc, component: acc + component * component
        )
        valid_df = embeddings.filter(
            F.col("label").isNotNull() & (squared_norm < SQUARED_NORM_LIMIT)
        )
        n_rows, n_anchors, dim = valid_df.agg(
            F.count("*"), F.count_if(is_anchor), F.max(F.size("embedding"))
        ).first()
        dim = ceil((dim or 1) / SEGMENT_WIDTHS[0]) * SEGMENT_WIDTHS[0]
        padding = F.array_repeat(F.lit(0), dim - F.size("embedding"))
        rows = valid_df.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            F.col("label").cast("long"),
            is_anchor.alias("is_anchor"),
            F.concat(
                F.transform(scaled, lambda component: F.floor(component)), padding
            ).alias("vector"),
        )
        schema = ", ".join(
            [
                rows.schema.toNullable().toDDL(),
                *(f"{name} array<float>" for name in SUMMARY_COLUMNS),
            ]
        )
        self.rows = materialize(rows.mapInArrow(_with_summaries, schema))

        rows_per_block = max(config.block_components // dim, 1)
        parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
        self.anchor_blocks = max(ceil(n_anchors / rows_per_block), 1)
        self.row_blocks = max(
            ceil(n_rows / rows_per_block), ceil(parallelism / self.anchor_blocks)
        )

    def search(
        self, anchors: DataFrame, label_predicate: Callable[..., np.ndarray], k: int
    ) -> DataFrame:
        """Return the top `k` other rows for each `anchor` and `band` in its `bands`, with `score` and rank (`place`).

        Only rows whose label satisfies `label_predicate` against the anchor's label are searched.
        """

        def replicate_to_tiles(
            df: DataFrame,
            n_blocks: int,
            stride: int,
            n_other_blocks: int,
            other_stride: int,
        ) -> DataFrame:
            first_tile = F.pmod(F.hash("row"), F.lit(n_blocks)) * stride
            tile_ids = F.sequence(
                first_tile,
                first_tile + (n_other_blocks - 1) * other_stride,
                F.lit(other_stride),
            )
            return df.withColumn("tile", F.explode(tile_ids)).repartitionById(
                n_blocks * n_other_blocks, "tile"
            )

        queries = replicate_to_tiles(
            anchors, self.anchor_blocks, self.row_blocks, self.row_blocks, 1
        )
        rows = replicate_to_tiles(
            self.rows, self.row_blocks, 1, self.anchor_blocks, self.row_blocks
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
        tiles = (
            queries.toDF(*queries.columns)
            .groupBy("tile")
            .cogroup(rows.toDF(*rows.columns).groupBy("tile"))
        )
        hits = tiles.applyInArrow(
            lambda left, right: _search_tile(left, right, label_predicate, k),
            _HITS_SCHEMA,
        )
        return top_n_per_group(
            hits,
            ["anchor", "band"],
            [F.desc("score"), F.asc_nulls_last("vec_id"), "row"],
            k,
        )


def _with_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            [*batch.columns, *compute_segment_summaries(batch["vector"])],
            [*batch.column_names, *SUMMARY_COLUMNS],
        )


def _search_tile(
    anchors: pa.Table,
    rows: pa.Table,
    label_predicate: Callable[..., np.ndarray],
    k: int,
) -> pa.Table:
    hits = [np.empty((4, 0), np.int64)]
    if len(anchors) and len(rows):
        rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        block = Vectors.of(rows)
        queries = Vectors.of(anchors)
        row_ids = rows["row"].to_numpy()
        labels = rows["label"].to_numpy()
        for query_idx, anchor in enumerate(
            anchors.select(["row", "label", "bands"]).to_pylist()
        ):
            eligible = np.flatnonzero(
                label_predicate(labels, anchor["label"]) & (row_ids != anchor["row"])
            )
            hits.append(
                np.insert(
                    block.best(eligible, queries, query_idx, anchor["bands"], k),
                    0,
                    query_idx,
                    axis=0,
                )
            )
    query_idx, band, row_idx, score = np.concatenate(hits, axis=1)
    return pa.table(
        {
            "anchor": anchors["row"].take(query_idx),
            "anchor_id": anchors["vec_id"].take(query_idx),
            "band": band.astype(np.int32),
            "row": rows["row"].take(row_idx),
            "vec_id": rows["vec_id"].take(row_idx),
            "score": score,
        }
    )
