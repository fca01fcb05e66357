"""Flatten the JSON product feed into (product_id, category) pairs.

Each ``payload`` is JSON text.  An object with a ``products`` key contributes
the elements of that list, any other object contributes itself, an array
contributes its elements, and anything else contributes nothing.  Only object
elements count.  The id is the first truthy value of ``product_id``, ``id``,
``sku``; the category the first truthy of ``category``, ``product_category``,
else ``'unknown'``.  Truthy follows the usual JSON reading: empty strings,
zero, false and null are not.

Parsing uses Spark's VARIANT type, so every record is parsed once inside the
JVM, malformed text becomes null instead of failing, and the work is spread
over the feed's partitions like any other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import strip_sql

ID_KEYS = ("product_id", "id", "sku")
CATEGORY_KEYS = ("category", "product_category")


def _kind(v: str) -> str:
    """Upper-case type name of a variant value (OBJECT, ARRAY, STRING, BIGINT, ...)."""
    return f"regexp_extract(schema_of_variant({v}), '^([A-Z_]+)', 1)"


def _truthy_text(element: str, key: str) -> str:
    """SQL for the field as text when it is truthy, else null."""
    field = f"try_variant_get({element}, '$.{key}', 'variant')"
    text = f"try_variant_get({element}, '$.{key}', 'string')"
    number = f"try_variant_get({element}, '$.{key}', 'double')"
    kind = _kind(field)
    return (
        f"CASE WHEN {field} IS NULL OR is_variant_null({field}) THEN NULL "
        f"WHEN {kind} = 'STRING' THEN nullif({text}, '') "
        f"WHEN {kind} = 'BOOLEAN' THEN CASE WHEN {text} = 'true' THEN {text} END "
        f"WHEN {kind} IN ('OBJECT', 'ARRAY') THEN NULL "
        f"WHEN coalesce({number} <> 0D, false) THEN {text} END"
    )


ELEMENTS_SQL = (
    "CASE WHEN {kind} = 'OBJECT' AND try_variant_get(v, '$.products', 'variant') IS NOT NULL "
    "THEN coalesce(try_variant_get(v, '$.products', 'array<variant>'), cast(array() as array<variant>)) "
    "WHEN {kind} = 'OBJECT' THEN array(v) "
    "WHEN {kind} = 'ARRAY' THEN try_variant_get(v, '$', 'array<variant>') END"
).format(kind=_kind("v"))


def flatten_product_feed(feed: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Distinct ``(product_id, category)`` pairs over the whole feed."""
    parsed = feed.select(F.expr(f"try_parse_json(`{payload_col}`)").alias("v"))
    elements = parsed.select(F.explode(F.expr(ELEMENTS_SQL)).alias("e")).where(F.expr(f"{_kind('e')} = 'OBJECT'"))
    pid = "coalesce(" + ", ".join(_truthy_text("e", k) for k in ID_KEYS) + ")"
    cat = "coalesce(" + ", ".join(_truthy_text("e", k) for k in CATEGORY_KEYS) + ", 'unknown')"
    pairs = elements.select(
        F.expr(strip_sql(pid)).alias("product_id"), F.expr(strip_sql(cat)).alias("category")
    )
    return pairs.where(F.col("product_id").isNotNull()).distinct()


def product_document(spark: SparkSession, path: str) -> DataFrame:
    """Feed records (``feed_id``, ``payload``) of JSON files that each hold one document.

    A document is a list of products, or an object with such a list under ``products``.  Each file is read as
    one text, so a catalogue of over a gigabyte must come in several files below ``path``.
    """
    text = spark.read.text(path, wholetext=True)
    products = (
        "CASE WHEN ltrim(value) LIKE '[%' THEN from_json(value, 'array<string>') "
        "ELSE from_json(value, 'products array<string>').products END"
    )
    rows = text.select(F.explode(F.expr(products)).alias("payload"))
    return rows.select(F.monotonically_increasing_id().alias("feed_id"), "payload")
