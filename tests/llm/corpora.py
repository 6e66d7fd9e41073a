"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame

from tests.builders import make_df
from tests.comparing import count_shuffles_above

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc key row size shard slot node block leaf epoch turn score label n_tokens pii blob secrets locator digest "
    "fingerprint statistics count repeat _lane _metadata odd.name token_ids decoded position piece phrase run"
).split()
_TEXT_SCAN_PATTERN = r"FileScan parquet \S*\btext#"
SYLLABLES = "ka ne mi to ru sé la po ñu vi or em".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Covers nulls in every column, blank and very long texts, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    (900, None, "en", "src0"),
    (901, "", None, "src0"),
    (902, " \t\n\x0b\x0c\r", "en", None),
    (903, "One", "de", "src12"),
    (904, "Two\u00a0WORDS É😀", "fr", "elsewhere"),
    (905, generate_text(905, 60_000), "en", "src1"),
    (906, generate_text(906, 40), "en", "src1"),
    (906, generate_text(906, 40), "en", "src1"),
    (907, generate_text(907, 40), "es", "src17"),
    (907, generate_text(908, 40), "es", "src17"),
    (None, generate_text(909, 40), None, None),
    (None, generate_text(906, 40), "en", "src1"),
    (-5, "x" * 50_000, "en", "src2"),
]


def generate_vectors(n_rows: int, n_dims: int = 40) -> list[tuple]:
    """Generate (id, vector, label) rows with few distinct components to force score ties. A third share one vector."""
    rng = random.Random(n_rows)
    vectors = [
        [rng.choice([-0.5, 0.0, 0.25, 0.75]) for _ in range(n_dims)]
        for _ in range(n_rows)
    ]
    return [
        (vec_id, vectors[vec_id if vec_id % 3 else 0], rng.randrange(4))
        for vec_id in range(n_rows)
    ]


# Covers nulls at every level, non-finite components, mixed dimensions, duplicate rows and ids, and a single-row label.
EDGE_CASE_VECTORS = [
    (9000, None, 1),
    (9001, [0.5] * 40, None),
    (9002, [0.5, None] * 20, 1),
    (9003, [float("nan")] * 40, 1),
    (9004, [0.5, float("-inf")] * 20, 2),
    (9100, [], 1),
    (9101, [2.0, -0.001953125], 2),
    (9200, [0.25] * 70, 0),
    (9200, [0.25] * 70, 0),
    (9200, [-0.5] * 40, 3),
    (9300, [0.5] * 40, 77),
    (None, [0.75] * 40, 0),
    (-700, [40_000.0] * 40, -3),
    (-701, [30_000.0] * 40, -3),
    (-702, [20_000.0] * 40, 1),
]


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "src0") for doc_id, text in enumerate(texts)]


def make_documents_df(rows: list[tuple], n_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with an extra column per conflicting name, each set to its own name."""
    extra_columns = (f"'{name}' as `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_df(DOCUMENTS_SCHEMA, rows)
        .coalesce(n_partitions)
        .selectExpr("*", *extra_columns)
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def count_by_columns(data: DataFrame | list[dict], *columns: str) -> Counter:
    """Count rows grouped by the given columns."""
    rows = records(data) if isinstance(data, DataFrame) else data
    return Counter(tuple(row[name] for name in columns) for row in rows)


def assert_extra_columns_preserved(rows: list[dict], *output_columns: str) -> None:
    """Assert that the extra columns are unchanged, except those overwritten by `output_columns`."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )


def has_text_shuffle(plans: list[str]) -> bool:
    """Return whether any plan has an Exchange above its scan of the text column."""
    text_scan_plans = [plan for plan in plans if re.search(_TEXT_SCAN_PATTERN, plan)]
    assert text_scan_plans
    return any(
        count_shuffles_above(_TEXT_SCAN_PATTERN, plan) for plan in text_scan_plans
    )
