"""Production settings shared by the predefined queries and the corpus pipeline."""

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ratemill.llm.mixing import MixLevel, MixRecipe
from ratemill.llm.sharding import stored_size
from ratemill.sources import files

N_SHARDS = 40
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.7
PHRASES_PER_LANGUAGE = 2000
DOMAINS_FILE = "domains.json"

# Default domains for the numbered sources, used when the corpus has no domains file.
_SOURCE_NUMBERS_BY_DOMAIN = {
    "web": range(10),
    "books": range(10, 16),
    "wiki": range(16, 20),
}


def read_domains(spark: SparkSession, folder: str) -> dict[str, str]:
    """Read the source-to-domain mapping from the corpus folder's `DOMAINS_FILE`, falling back to the defaults."""
    if files.exists(spark, path := f"{folder}/{DOMAINS_FILE}"):
        return files.read_json(spark, path)
    return {
        f"src{number}": domain
        for domain, numbers in _SOURCE_NUMBERS_BY_DOMAIN.items()
        for number in numbers
    }


def build_training_recipe(domain_by_source: Mapping[str, str]) -> MixRecipe:
    """Build a recipe that samples 80% of a corpus by domain, language and source. Unmapped sources go to "other"."""
    levels = (
        MixLevel(
            "source",
            {"web": 0.5, "books": 0.3, "wiki": 0.2},
            default_weight=0.1,
            groups=domain_by_source,
        ),
        MixLevel(
            "lang",
            {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
            default_weight=0.02,
        ),
        MixLevel("source"),
    )
    return MixRecipe(levels, share=0.8, max_epochs=2, seed=42)


def shard_dimensions() -> list[Column | str]:
    """Return the sharding dimensions: language and log size. Source is omitted so that shards mix sources."""
    return ["lang", F.log(stored_size())]


def is_anchor() -> Column:
    """Return the predicate that selects anchor embeddings for hard negative mining."""
    return F.col("vec_id") % 100 == 0
