"""Parsing of paged API responses held as JSON text.

A page body is ``{"totalSize": n, "done": bool, "nextRecordsUrl": ...,
"records": [...]}``.  Bodies are parsed once into a VARIANT, so type checks
(is ``records`` an array, is ``done`` a boolean) and field extraction read the
binary form instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields kept from each contact record, all as strings.
CONTACT_FIELDS = ["Id", "Name", "Email", "Level__c", "Title"]


def parse_body(body: Column) -> Column:
    """VARIANT of a page body; NULL when the text is not valid JSON."""
    return F.try_parse_json(body)


def records_array(page: Column) -> Column:
    """The ``records`` array as ARRAY<VARIANT>; NULL unless it is an array."""
    return F.try_variant_get(page, "$.records", "array<variant>")


def _typed_field(page: Column, path: str, variant_type: str, spark_type: str) -> Column:
    value = F.try_variant_get(page, path, "variant")
    return F.when(F.schema_of_variant(value) == variant_type,
                  F.try_variant_get(page, path, spark_type))


def done_flag(page: Column) -> Column:
    """``done`` when it is a JSON boolean, else NULL."""
    return _typed_field(page, "$.done", "BOOLEAN", "boolean")


def total_size(page: Column) -> Column:
    """``totalSize`` when it is a JSON integer, else NULL."""
    return _typed_field(page, "$.totalSize", "BIGINT", "bigint")


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add ``valid``, ``records``, ``done`` and ``total_size`` to each page.

    A page is valid when its body is a JSON object whose ``records`` is an
    array.  For invalid pages the other three columns are NULL.
    """
    parsed = pages.withColumn("_page", parse_body(F.col("body")))
    recs = records_array(F.col("_page"))
    valid = recs.isNotNull()
    return (parsed
            .withColumn("valid", valid)
            .withColumn("records", F.when(valid, F.size(recs).cast("bigint")))
            .withColumn("done", F.when(valid, done_flag(F.col("_page"))))
            .withColumn("total_size", F.when(valid, total_size(F.col("_page"))))
            .drop("_page"))


def explode_records(pages: DataFrame, keep: list[str] | None = None,
                    fields: list[str] | None = None) -> DataFrame:
    """One row per record of every valid page.

    Unparseable pages contribute nothing.  ``pos`` is the record's 0-based
    position in its page's array; each field is a string, NULL when the key is
    missing or JSON null; other keys are ignored.
    """
    keep = keep if keep is not None else [c for c in pages.columns if c != "body"]
    fields = fields or CONTACT_FIELDS
    recs = records_array(parse_body(F.col("body")))
    exploded = (pages.select(*keep, F.posexplode(recs).alias("pos", "_rec")))
    return exploded.select(
        *keep, F.col("pos").cast("bigint").alias("pos"),
        *[F.try_variant_get(F.col("_rec"), f"$.{name}", "string").alias(name) for name in fields])
