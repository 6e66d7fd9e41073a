"""Secret scanning with an incremental ledger.

Each file version is content-addressed by the SHA-256 of its text. The ledger records which rule versions have scanned
each blob and their findings, so a blob is scanned once per rule version, however many paths and commits reference it.
The ledger stores only offsets, never the secrets.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.llm.corpus import pack_columns, map_texts, unpack_columns, text_or_empty
from ratemill.llm.locators import fetch_by_locators, row_locator, write_to_scratch
from ratemill.operators.relational import salted_join
from ratemill.sources import files
from ratemill.sources.scratch import materialize, create_scratch_folder

_FINDINGS_TYPE = "array<struct<rule: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """An ASCII regex rule reporting leftmost non-overlapping matches whose `group` is at least `min_length` long.

    `keywords` is an optional case-insensitive prefilter: texts with none are skipped, so every match must contain one.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    keywords: tuple[bytes, ...] = ()

    @property
    def version(self) -> str:
        """An id derived from the rule's definition. Any edit changes it, which triggers a rescan for this rule."""
        return f"{self.kind}@{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
        keywords=(b"passw", b"secret", b"token", b"key"),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_texts(
    texts: list[bytes], rules: Sequence[SecretRule]
) -> list[list[tuple[str, int, int]]]:
    """Return each text's findings as (rule version, start, end), with offsets in code points."""
    rules_by_version = {rule.version: rule for rule in rules}
    results = []
    for raw in texts:
        text, lowercased = raw.decode(errors="replace"), raw.lower()
        results.append(
            [
                (version, *span)
                for version, rule in rules_by_version.items()
                if not rule.keywords
                or any(keyword in lowercased for keyword in rule.keywords)
                for span in rule.spans(text)
            ]
        )
    return results


def blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


class SecretScanLedger:
    """A record of completed scans, stored in a shared folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the versions of the `rules` that ran and their `findings`."""
        paths = [
            files.as_glob(f"{self.folder}/{name}")
            for name in files.list_names(self.spark, self.folder)
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def scan(
        self, history: DataFrame | str, rules: Sequence[SecretRule] = RULES
    ) -> DataFrame:
        """Scan incrementally and return every row of `history` with `blob` and `secrets` in place of `text`.

        `history` is a Parquet path or a DataFrame with one row per file version. Other columns, such as id, path and
        commit, pass through unchanged; existing `blob` and `secrets` columns are overwritten. `secrets` lists (kind,
        start, end) in code points, end exclusive, sorted by start and then by the order of `rules`. Texts are never
        truncated, and null texts are treated as empty. Duplicate rows are preserved. Empty input returns no rows.
        """
        df = self.spark.read.parquet(
            write_to_scratch(history) if isinstance(history, DataFrame) else history
        )
        file_versions = pack_columns(df, blob=blob_hash(), locator=row_locator(df))
        file_versions = materialize(
            file_versions.withColumn("doc", F.col("doc").withField("text", F.lit("")))
        )
        rules_by_version = {rule.version: rule for rule in rules}
        self._scan_unseen(file_versions, rules_by_version)
        joined = salted_join(
            file_versions,
            self._secrets(rules_by_version),
            ["blob"],
            ["locator"],
            "left",
        )
        return unpack_columns(
            joined.withColumn("secrets", F.coalesce("secrets", F.array())),
            "blob",
            "secrets",
        ).drop("text")

    def _scan_unseen(
        self, file_versions: DataFrame, rules_by_version: dict[str, SecretRule]
    ) -> None:
        """Scan one copy of each blob with the rules not yet applied to it, committing each batch atomically."""
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        blobs = (
            file_versions.groupBy("blob")
            .agg(F.min("locator").alias("locator"))
            .join(seen, "blob", "left")
        )
        unseen_rules = F.array_except(
            _string_array_literal(rules_by_version), F.coalesce("seen", F.array())
        )
        pending = materialize(
            blobs.select("locator", unseen_rules.alias("rules")).filter(
                F.size("rules") > 0
            )
        )
        # Safe to collect: the number of distinct lists is bounded by the number of rule set changes.
        for (versions,) in pending.select("rules").distinct().collect():
            rules = [rules_by_version[version] for version in versions]
            findings = map_texts(
                lambda texts, rules=rules: scan_texts(texts, rules), _FINDINGS_TYPE
            )
            columns = [
                blob_hash().alias("blob"),
                _string_array_literal(versions).alias("rules"),
                findings.alias("findings"),
            ]
            scanned = fetch_by_locators(
                pending.filter(F.col("rules") == _string_array_literal(versions)),
                columns,
            )
            with files.written_whole(
                self.spark, f"{self.folder}/{uuid.uuid4().hex}"
            ) as staging_path:
                scanned.drop("locator").write.parquet(staging_path)

    def _secrets(self, rules_by_version: dict[str, SecretRule]) -> DataFrame:
        """Return the `secrets` of each blob that has findings for the given rule versions."""
        rule_order = F.array_position(
            _string_array_literal(rules_by_version), F.col("rule")
        ).cast("int")
        findings = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("order", rule_order)
            .filter("order > 0")
        )
        kinds = _string_array_literal([rule.kind for rule in rules_by_version.values()])
        secrets = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "order", "end"))),
            lambda span: F.struct(
                F.element_at(kinds, span["order"]).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return findings.groupBy("blob").agg(secrets.alias("secrets"))


def _string_array_literal(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def find_secrets(
    spark: SparkSession, history: DataFrame | str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Run a one-off `SecretScanLedger.scan` against an empty temporary ledger."""
    return SecretScanLedger(spark, create_scratch_folder(spark)).scan(history, rules)
