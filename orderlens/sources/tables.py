"""The nine raw inputs: declared schemas, reading, name and text normalisation.

Inputs are read from ``<root>/<name>.parquet`` (or ``.csv`` / ``.json`` when
``fmt`` says so).  Reading keeps every row; cleaning and deduplication happen
later in ``orderlens.operators.cleaning``.  Two hidden columns record each
row's position in its table (``_src_file``, ``_src_row``) so that "keep the
later row" tie-breaks follow table order, not task scheduling.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import strip_sql
from orderlens.functions.timecols import parse_text_timestamp_sql
from orderlens.sources.product_feed import product_document

# Declared column types of each input, in the order they are landed.
SCHEMAS: dict[str, str] = {
    "shop_users": (
        "user_id bigint, signup_ts timestamp_ntz, created_at timestamp_ntz, home_city string, "
        "home_pincode string, device_id string, referral_code string"
    ),
    "shop_sessions": (
        "session_id bigint, user_id bigint, session_ts timestamp_ntz, device_id string, "
        "device_type string, channel string, landing_path string, ingested_at timestamp_ntz"
    ),
    "shop_orders": (
        "order_id bigint, user_id bigint, session_id bigint, order_ts timestamp_ntz, "
        "created_at timestamp_ntz, gross_amount double, discount_amount double, net_amount double, "
        "payment_method string, coupon_id string, shipping_city string, shipping_pincode string, "
        "order_status string"
    ),
    "order_items": "order_id bigint, product_id string, qty double, unit_price double",
    "payments": (
        "payment_id bigint, order_id bigint, payment_ts timestamp_ntz, status string, method string, "
        "amount double, gateway_ref string, ingested_at timestamp_ntz"
    ),
    "shipments": (
        "shipment_id bigint, order_id bigint, shipment_ts timestamp_ntz, status string, courier string, "
        "awb string"
    ),
    "refunds": (
        "refund_id bigint, order_id bigint, refund_ts timestamp_ntz, refund_amount double, "
        "refund_reason string, refund_status string"
    ),
    "product_feed": "feed_id bigint, payload string",
    "coupons": (
        "coupon_id string, coupon_type string, discount_value double, discount_pct double, "
        "max_discount double, min_cart_value double, new_user_only int, allowed_category string, "
        "start_date date, end_date date"
    ),
}

INPUT_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Schemas of the inputs as they arrive, before typing: export times are text.
ARRIVAL_SCHEMAS: dict[str, str] = {
    name: ddl.replace("created_at timestamp_ntz", "created_at string") for name, ddl in SCHEMAS.items()
}

# Names under which some exports deliver a declared column.
OTHER_NAMES = {"payments": {"payment_status": "status"}, "shipments": {"shipment_status": "status"}}

# Strings that stand for a missing value in text exports.
CSV_NULLS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Text may hold commas, quotes, line breaks and outer spaces. A file is read by one task: deliver large tables in several.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Inputs whose later versions replace earlier ones; they carry row positions.
ORDERED_INPUTS = ("shop_users", "shop_sessions", "shop_orders")


def declared_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def read_input(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input exactly as stored; a missing input raises naming it.

    Beside CSV or JSON files the product feed is a JSON document, see ``product_document``.
    """
    document = name == "product_feed" and fmt in ("csv", "json")
    path = f"{root.rstrip('/')}/{name}.{'json' if document else fmt}"
    try:
        reader = spark.read
        if document:
            df = product_document(spark, path)
        elif fmt == "csv":
            # Text as written; typed later by ``conform``.
            df = reader.options(**CSV_OPTIONS).csv(path)
            df = df.replace(dict.fromkeys(CSV_NULLS), subset=df.columns)
        elif fmt == "json":
            df = reader.json(path)
        else:
            df = reader.format(fmt).load(path)
        df.schema  # resolve now so a missing path fails here
    except AnalysisException as exc:
        raise FileNotFoundError(f"Missing raw input '{name}' at {path}") from exc
    return df


def with_row_position(df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Add ``_src_file`` and ``_src_row``: the row's file and its index within that file."""
    if fmt == "parquet":
        return df.select(
            "*",
            F.col("_metadata.file_path").alias("_src_file"),
            F.col("_metadata.row_index").alias("_src_row"),
        )
    return df.select(
        "*", F.col("_metadata.file_path").alias("_src_file"), F.monotonically_increasing_id().alias("_src_row")
    )


def name_columns(df: DataFrame, name: str, others: bool = False) -> DataFrame:
    """The declared columns of input ``name`` under their declared names, and the row position if there is one.

    With ``others``, columns that aren't declared stay too, trimmed, in lower case and with underscores for
    spaces and hyphens; of several that are then named alike, the first.

    A stored name stands for a declared one whatever its case, outer spaces, and spaces or hyphens in place
    of underscores; the exact name wins over such a variant. Without the key column (the first declared) the
    input can't be used, and an error says so.
    """
    found: dict[str, str] = {}
    declared = declared_schema(name).names
    for stored in df.columns:
        spelled = re.sub("[ -]", "_", stored.strip()).lower()
        column = OTHER_NAMES.get(name, {}).get(spelled, spelled)
        known = column in declared or others and stored not in ("_src_file", "_src_row")
        if known and (column not in found or stored == column):
            found[column] = stored
    if declared[0] not in found:
        raise ValueError(f"Raw input '{name}' has no column '{declared[0]}', only {df.columns}")
    quoted = {column: "`" + stored.replace("`", "``") + "`" for column, stored in found.items()}
    position = [c for c in ("_src_file", "_src_row") if c in df.columns]
    return df.select(*[F.col(q).alias(column) for column, q in quoted.items()], *position)


def standardize(df: DataFrame) -> DataFrame:
    """Strip every text value (tabs included)."""
    return df.selectExpr(
        *[
            f"{strip_sql(f'`{f.name}`')} AS `{f.name}`" if isinstance(f.dataType, T.StringType) else f"`{f.name}`"
            for f in df.schema.fields
        ]
    )


def conform(df: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast to the declared schema; absent columns become typed nulls.

    Export times (``created_at``) held as text are parsed value by value (bad values become
    null); other casts use ``try_cast`` so a stray value never fails the job.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared_schema(name).fields:
        target = field.dataType.simpleString()
        q = f"`{field.name}`"
        src = schema.get(field.name)
        if src is None:
            cols.append(f"CAST(NULL AS {target}) AS {q}")
        elif src == field.dataType:
            cols.append(q)
        elif isinstance(field.dataType, T.TimestampNTZType) and isinstance(src, T.StringType) and field.name == "created_at":
            cols.append(f"{parse_text_timestamp_sql(q)} AS {q}")
        elif isinstance(field.dataType, T.TimestampNTZType) and isinstance(src, T.TimestampType):
            cols.append(f"CAST({q} AS timestamp_ntz) AS {q}")
        else:
            cols.append(f"try_cast({q} AS {target}) AS {q}")
    cols.extend(f"`{k}`" for k in keep if k in schema)
    return df.selectExpr(*cols)


class RawInputs:
    """The nine inputs, standardised and typed, every row kept.

    Tables are loaded on first use, so a job touching three inputs only reads
    three.  Build one from a folder with ``from_root`` or from DataFrames
    already in hand with ``from_frames``; both go through the same
    standardisation and typing.  ``rollups`` holds per-order rollups that are
    known already and needn't be made from rows.  ``one_version`` says that
    only the latest version of each session is left.
    """

    _ATTRS = {
        "users": "shop_users",
        "sessions": "shop_sessions",
        "orders": "shop_orders",
        "items": "order_items",
        "payments": "payments",
        "shipments": "shipments",
        "refunds": "refunds",
        "coupons": "coupons",
        "product_feed": "product_feed",
    }

    def __init__(self, loader: Callable[[str], DataFrame], rollups: dict[str, DataFrame] | None = None, one_version: bool = False):
        self._loader = loader
        self.rollups = rollups
        self.one_version = one_version
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "RawInputs":
        return cls(lambda name: load_table(spark, root, name, fmt))

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "RawInputs":
        """Wrap raw DataFrames keyed by input name (e.g. ``'shop_orders'``)."""

        def load(name: str) -> DataFrame:
            if name not in frames:
                raise FileNotFoundError(f"Missing raw input '{name}'")
            df = frames[name]
            keep: tuple[str, ...] = ()
            if name in ORDERED_INPUTS:
                df = df.select("*", F.monotonically_increasing_id().alias("_src_row")).withColumn(
                    "_src_file", F.lit("")
                )
                keep = ("_src_file", "_src_row")
            return conform(standardize(name_columns(df, name)), name, keep)

        return cls(load)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    def __getattr__(self, attr: str) -> DataFrame:
        if attr.startswith("_") or attr not in self._ATTRS:
            raise AttributeError(attr)
        return self.table(self._ATTRS[attr])


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", others: bool = False) -> DataFrame:
    """Read, standardise and type one input (row positions kept for ordered inputs, undeclared columns if ``others``)."""
    df = read_input(spark, root, name, fmt)
    keep: tuple[str, ...] = ()
    if name in ORDERED_INPUTS:
        df = with_row_position(df, fmt)
        keep = ("_src_file", "_src_row")
    named = name_columns(df, name, others)
    keep += tuple(c for c in named.columns if c not in declared_schema(name).names and c not in keep)
    return conform(standardize(named), name, keep)


def load_inputs(spark: SparkSession, root: str, fmt: str = "parquet") -> RawInputs:
    """Inputs under ``root``, loaded on first use; a missing one raises naming it."""
    return RawInputs.from_root(spark, root, fmt)
