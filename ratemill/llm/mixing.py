"""Mix sources to target weights using hierarchical token budgets.

The budget is allocated top-down over a tree such as domain, language, source. Each node splits its budget among its
children by weight. A child's shortfall is redistributed to its siblings, and to other branches only once all siblings
are at capacity. Each leaf then samples documents in seeded random order, epoch by epoch, until it reaches its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.llm.corpus import document_key, pack_columns, unpack_columns
from ratemill.llm.tokens import token_count
from ratemill.operators.relational import salted_join
from ratemill.sources.scratch import materialize

DEFAULT_BRANCH = "other"
_RESULT_COLUMNS = ("leaf", "n_tokens", "epoch", "position")


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree. Its branches are the values of `column`, or the names that `groups` maps them to.

    Weights are relative among siblings, and a branch missing from `weights` gets `default_weight`. Nulls and values
    missing from `groups` are assigned to the "other" branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, str] | None = None

    def __post_init__(self):
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights can't be negative")

    def branch(self) -> Column:
        value = F.col(self.column).cast("string")
        return F.coalesce(
            value if self.groups is None else _map_lookup(self.groups, value),
            F.lit(DEFAULT_BRANCH),
        )

    def weight(self, branch: Column) -> Column:
        return F.coalesce(
            _map_lookup(self.weights, branch), F.lit(self.default_weight)
        ).cast("double")


@dataclass(frozen=True)
class MixRecipe:
    """The tree levels and budget: `total_tokens` if set, else a `share` of the corpus. No leaf exceeds `max_epochs`."""

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    return (
        F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)
        if mapping
        else F.lit(None)
    )


def mix_documents(
    docs: DataFrame,
    recipe: MixRecipe,
    tokens: Column | None = None,
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the `keep` columns of each sampled row, once per `epoch` (0-based) in which it is sampled.

    Each row also gets its `leaf`, its `n_tokens` and its `position` in the epoch's seeded order, from 0 to 1. `tokens`
    is the per-row token count, which defaults to `token_count` and is evaluated once.

    Documents are never truncated, so a leaf can exceed its budget by less than its last document. Rows with the same
    id and text are included or excluded together. Null and empty texts, and null or negative counts, count as zero
    tokens: they are sampled like any other row, unless their leaf has no tokens at all. The four output columns replace
    existing columns with the same names. An empty corpus produces no rows.
    """
    packed_df = pack_columns(
        docs,
        keep,
        leaf=F.array(*(level.branch() for level in recipe.levels)),
        n_tokens=F.greatest(
            (token_count(docs.sparkSession) if tokens is None else tokens).cast("long"),
            F.lit(0),
        ),
        identity=F.xxhash64(document_key()),
    )
    rows = materialize(packed_df)
    leaf_stats = materialize(
        rows.groupBy("leaf").agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs")
        )
    )
    epoch_exprs = ["budget div supply as full_epochs", "budget % supply as rest"]
    budgets = materialize(
        plan_budgets(leaf_stats, recipe)
        .filter("budget > 0")
        .selectExpr("leaf", "n_docs", *epoch_exprs)
    )

    def sort_key(epoch_col: str) -> Column:
        return F.xxhash64(F.lit(recipe.seed), F.col(epoch_col).cast("long"), "identity")

    def with_sort_keys(df: DataFrame, leaves: DataFrame) -> DataFrame:
        """Join the leaf's columns and add `turn`, the row's random sort key in the leaf's final, partial epoch."""
        return salted_join(df, leaves, ["leaf"], ["identity"]).withColumn(
            "turn", sort_key("full_epochs")
        )

    plan = materialize(
        budgets.join(
            _find_sampling_cutoffs(with_sort_keys(rows.drop("doc"), budgets)),
            "leaf",
            "left",
        )
    )
    n_epochs = F.col("full_epochs") + F.when(
        F.col("turn") <= F.col("last_turn"), 1
    ).otherwise(0)
    epochs = F.when(n_epochs > 0, F.sequence(F.lit(0), (n_epochs - 1).cast("int")))
    sampled_df = with_sort_keys(rows, plan).withColumn("epoch", F.explode(epochs))
    return unpack_columns(
        sampled_df.withColumn("position", sort_key("epoch") / 2.0**64 + 0.5),
        *_RESULT_COLUMNS
    )


def plan_budgets(leaves: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add an integer `budget` to each `leaf` (its path from the root), given its available tokens in `supply`.

    The budgets sum to the recipe's budget, or to the total capacity of the leaves if that is smaller.
    """
    total = recipe.total_tokens
    if total is None:
        total = round(recipe.share * (leaves.agg(F.sum("supply")).first()[0] or 0))
    weights = [
        level.weight(F.col("leaf")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    eligible = leaves.filter(F.array_min(F.array(*weights)) > 0)
    capacity = F.sum(F.floor(F.col("supply") * recipe.max_epochs)).alias("capacity")

    nodes = None
    for depth, weight in enumerate(weights):
        children = eligible.groupBy(
            F.slice("leaf", 1, depth + 1).alias("node"), weight.alias("weight")
        ).agg(capacity)
        children = children.withColumn("parent", F.slice("node", 1, depth))
        if nodes is None:
            children = children.withColumn("allowance", F.lit(total))
        else:
            children = children.join(nodes.toDF("parent", "allowance"), "parent")
        nodes = _allocate_child_budgets(children)
    return leaves.join(nodes.toDF("leaf", "budget"), "leaf", "left").fillna(0, "budget")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings get the same tokens per unit of weight, capped at their capacity."""
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "node")
    desc_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("node")
    )
    remaining_budget = (
        F.col("allowance") - F.sum("capacity").over(asc_window) + F.col("capacity")
    )
    df = children.withColumn(
        "rate", remaining_budget / F.sum("weight").over(desc_window)
    )
    df = df.withColumn(
        "exact",
        F.least("capacity", F.col("weight") * F.max("rate").over(sibling_window)),
    )
    # Round the running total rather than each allocation to preserve the sum across siblings.
    df = df.withColumn("so_far", F.round(F.sum("exact").over(asc_window)).cast("long"))
    return df.select(
        "node",
        (F.col("so_far") - F.lag("so_far", default=0).over(asc_window)).alias("budget"),
    )


def _find_sampling_cutoffs(df: DataFrame) -> DataFrame:
    """For each leaf with a partial epoch, find the sort key (`turn`) at which its cumulative tokens reach `rest`.

    Sort keys are uniform, so their leading bits split a leaf of n documents into about sqrt(n) evenly sized blocks.
    Only the block totals and the single block containing the cutoff need to be sorted.
    """
    df = df.filter("rest > 0").withColumn(
        "block", F.expr("shiftright(turn, 63 - int(log2(n_docs) / 2))")
    )
    cutoff_blocks = _find_cutoff_step(df, "block")
    cutoff_keys = _find_cutoff_step(
        df.drop("rest").join(cutoff_blocks, ["leaf", "block"]), "turn"
    )
    return cutoff_keys.select("leaf", F.col("turn").alias("last_turn"))


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Return each leaf's first `step_col` value where cumulative tokens reach `rest`, and the budget left before it."""
    steps = df.groupBy("leaf", "rest", step_col).agg(F.sum("n_tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(step_col)
    ) - F.col("tokens")
    steps = steps.withColumn("rest", F.col("rest") - preceding_tokens)
    return steps.filter("rest between 1 and tokens").select("leaf", step_col, "rest")
