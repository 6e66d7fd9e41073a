"""Parse currency codes and names from SDMX codelist documents."""

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from ratemill.operators.relational import first_per_group
from ratemill.schemas import COLUMN_WIDTHS, CURRENCY_CODE_WIDTH

CURRENCY_CODELIST = "CL_CURRENCY"
MIN_CODE_LENGTH = 3
CODE_ORDER = ["codelist_id", "place"]


def validate_codes(documents_df: DataFrame) -> DataFrame:
    """Parse and validate currency codelists, returning one row per code and one per malformed document.

    `reason` is null for valid codes. Spark's XML functions can neither match elements at arbitrary depth nor
    skip malformed documents, so each task parses its documents with ElementTree.
    """
    schema = pa.schema(
        {
            "codelist_id": pa.int64(),
            "place": pa.int64(),
            "id": pa.string(),
            "name": pa.string(),
        }
    )

    def extract_codes(codelist_id: int, body: str) -> Iterator[dict]:
        document = ElementTree.Element("document")
        try:
            document.append(ElementTree.fromstring(body))
        except ElementTree.ParseError:
            yield {"codelist_id": codelist_id}
        code_elements = set(
            document.iterfind(f".//{{*}}Codelist[@id='{CURRENCY_CODELIST}']/{{*}}Code")
        )
        for position, code in enumerate(
            (element for element in document.iter() if element in code_elements),
            start=1,
        ):
            names = ("".join(name.itertext()) for name in code.iterfind("{*}Name"))
            name = next(filter(None, names), None)
            yield {
                "codelist_id": codelist_id,
                "place": position,
                "id": code.get("id"),
                "name": name,
            }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [
                code
                for document in batch.to_pylist()
                for code in extract_codes(**document)
            ]
            yield pa.RecordBatch.from_pylist(codes, schema)

    return (
        documents_df.select("codelist_id", "body")
        .mapInArrow(
            parse_batches, "codelist_id bigint, place bigint, id string, name string"
        )
        .selectExpr(
            *CODE_ORDER,
            f"rtrim(left(id, {CURRENCY_CODE_WIDTH})) as currency_code",
            f"left(name, {COLUMN_WIDTHS['currency_name']}) as currency_name",
            f"""case when place is null then 'ILL_FORMED'
                     when currency_code is null or length(currency_code) < {MIN_CODE_LENGTH} then 'SHORT_CODE'
                end as reason""",
        )
    )


def get_code_entries(validated_df: DataFrame) -> DataFrame:
    """Deduplicate by currency code, keeping the first valid occurrence."""
    return first_per_group(
        validated_df.filter("reason is null").drop("reason"),
        ["currency_code"],
        CODE_ORDER,
    )


def get_rejected_codes(validated_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return malformed documents and invalid or duplicate codes with their rejection reasons."""
    return validated_df.join(entries_df, CODE_ORDER, "left_anti").fillna(
        {"reason": "REPEATED_CODE"}
    )
