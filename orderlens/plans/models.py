"""Supervised risk models: refund probability and cash-on-delivery return-to-origin probability.

Features only use what is known when the order is placed: the order itself,
its user, session, lines and payment attempts, and outcomes of the same
user's or postcode's orders from strictly earlier days.  Whole-period group
statistics of the scored fact are deliberately not used, because they include
later orders.  History features aggregate to one row per (key, day) before a
running sum over days, so a hot postcode or account costs at most one row per
day in its window.

Training is a Spark ML pipeline (assembler, scaler, logistic regression),
fitted on orders before the test window (the last ``test_days`` days before
the latest order) and saved under the given folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import config
from orderlens.operators import cleaning, signals
from orderlens.plans import fact as fact_plan
from orderlens.session import stored
from orderlens.sources.tables import RawInputs


def prior_days_history(df: DataFrame, key: str, ts_col: str, sums: dict[str, str], prefix: str) -> DataFrame:
    """Add ``{prefix}orders`` and ``{prefix}<name>``: totals over the key's orders on strictly earlier days."""
    dated = df.withColumn("_day", F.to_date(ts_col))
    daily = dated.where(F.col(key).isNotNull() & F.col("_day").isNotNull()).groupBy(key, "_day").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(f"_{name}") for name, src in sums.items()]
    )
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    cum = daily.select(
        key, "_day",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(f"{prefix}orders"),
        *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"{prefix}{name}") for name in sums],
    )
    out = dated.join(cum, [key, "_day"], "left").drop("_day")
    fills = {f"{prefix}orders": 0, **{f"{prefix}{name}": 0 for name in sums}}
    return out.fillna(fills)


def order_time_features(inputs: RawInputs) -> DataFrame:
    """Cleaned, dated orders with order-time features and both labels (refund_flag, rto_flag)."""
    rules = config.APPLIED_RULES
    df = fact_plan.orders_with_rollups(inputs).where(F.col("order_ts").isNotNull())
    df = df.withColumns(signals.order_flags(rules))
    users = cleaning.clean_users(inputs.users).select("user_id", "signup_ts")
    df = df.join(users, "user_id", "left").withColumns(signals.new_user_columns(rules))
    df = prior_days_history(df, "user_id", "order_ts", {"refunds": "refund_flag", "rto": "rto_flag"}, "user_prior_")
    df = prior_days_history(df, "shipping_pincode", "order_ts", {"rto": "rto_flag"}, "pin_prior_")
    signup_unknown = F.col("days_since_signup") == config.UNKNOWN_DAYS
    return df.withColumns(
        {
            "f_log_net": F.log1p(F.greatest(F.col("net_amount"), F.lit(0.0))),
            "f_discount": F.log1p("discount_pct"),
            "f_new_user": F.col("new_user_flag").cast("double"),
            "f_signup_days": F.when(signup_unknown, 0.0).otherwise(F.log1p(F.greatest(F.col("days_since_signup"), F.lit(0)))),
            "f_unknown_signup": signup_unknown.cast("double"),
            "f_failed": F.log1p("failed_attempts"),
            "f_attempts": F.log1p("payment_attempts"),
            "f_items": F.col("item_count").cast("double"),
            "f_log_qty": F.log1p(F.greatest(F.col("total_qty"), F.lit(0.0))),
            "f_cod": F.col("cod_flag").cast("double"),
            "f_coupon": F.col("coupon_used_flag").cast("double"),
            "f_user_prior_orders": F.log1p(F.col("user_prior_orders").cast("double")),
            "f_user_prior_refund_rate": (F.col("user_prior_refunds") + F.lit(0.1))
            / (F.col("user_prior_orders") + F.lit(1.0)),
            "f_user_prior_rto_rate": (F.col("user_prior_rto") + F.lit(0.1)) / (F.col("user_prior_orders") + F.lit(1.0)),
            "f_pin_prior_orders": F.log1p(F.col("pin_prior_orders").cast("double")),
            "f_pin_prior_rto_rate": (F.col("pin_prior_rto") + F.lit(0.1)) / (F.col("pin_prior_orders") + F.lit(1.0)),
            "f_unknown_pin": (F.col("shipping_pincode") == "unknown").cast("double"),
        }
    )


REFUND_FEATURES = (
    "f_log_net", "f_discount", "f_new_user", "f_signup_days", "f_unknown_signup", "f_failed", "f_attempts", "f_items", "f_log_qty",
    "f_cod", "f_coupon", "f_user_prior_orders", "f_user_prior_refund_rate", "f_pin_prior_rto_rate",
)
RTO_FEATURES = (
    "f_log_net", "f_discount", "f_new_user", "f_signup_days", "f_unknown_signup", "f_failed", "f_attempts", "f_items", "f_log_qty",
    "f_coupon", "f_user_prior_orders", "f_user_prior_rto_rate", "f_pin_prior_orders", "f_pin_prior_rto_rate",
    "f_unknown_pin",
)


def split_by_time(df: DataFrame, test_days: int) -> tuple[DataFrame, DataFrame]:
    """Training rows before, test rows within the last ``test_days`` days before the latest order."""
    latest = df.agg(F.max("order_ts")).first()[0]
    if latest is None:
        return df.limit(0), df.limit(0)
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(test_days)} DAYS")
    return df.where(F.col("order_ts") <= cutoff), df.where(F.col("order_ts") > cutoff)


def fit_and_score(
    rows: DataFrame, features: tuple[str, ...], label: str, model_path: str, out_col: str, test_days: int = 28
) -> DataFrame:
    """Fit on the training window, save the model, return (order_id, probability) for the test window.

    The features are stored once; the cutoff, the scaler, every step of the fit and the scoring read them there.
    """
    rows = stored(rows.select("order_id", "order_ts", label, *features), "model-features")
    train, test = split_by_time(rows, test_days)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="_features", labelCol="_label", maxIter=100, regParam=0.01, elasticNetParam=0.0
            ),
        ]
    )
    model: PipelineModel = pipeline.fit(train.withColumn("_label", F.col(label).cast("double")))
    model.write().overwrite().save(model_path)
    scored = model.transform(test.withColumn("_label", F.col(label).cast("double")))
    return scored.select("order_id", vector_to_array("probability")[1].alias(out_col))


def refund_risk_model(inputs: RawInputs, model_path: str, test_days: int = 28) -> DataFrame:
    """Refund probability of each test-window order."""
    rows = order_time_features(inputs)
    return fit_and_score(rows, REFUND_FEATURES, "refund_flag", model_path, "refund_probability", test_days)


def rto_risk_model(inputs: RawInputs, model_path: str, test_days: int = 28) -> DataFrame:
    """Return-to-origin probability of each cash-on-delivery test-window order."""
    rows = order_time_features(inputs).where(F.col("cod_flag") == 1)
    return fit_and_score(rows, RTO_FEATURES, "rto_flag", model_path, "rto_probability", test_days)
