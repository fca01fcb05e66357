"""Rescore orders under another rule set (e.g. the memo's printed rules) for comparison.

Group statistics do not depend on the rules, only the thresholds applied to
them do, so the signal fact is built once and every rule-dependent flag is
re-derived from its raw statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import config
from orderlens.config import RuleSet
from orderlens.operators import scoring, signals

RULE_DEPENDENT = (
    "high_discount_flag", "discount_severity_score", "new_user_flag", "new_user_plus_coupon",
    "refund_history_user_flag", "device_reuse_score", "pincode_reuse_score", "coupon_repeat_user_flag",
    "coupon_device_reuse_flag", "high_rto_pincode_flag", "value_outlier_flag",
)


def rescore(signal_fact: DataFrame, rules: RuleSet, prefix: str) -> DataFrame:
    """Add ``{prefix}risk_score``, band and reasons under ``rules`` to a signal fact."""
    new = (F.col("days_since_signup") <= rules.new_user_days).cast("int")
    flags = {
        "high_discount_flag": (F.col("discount_pct") >= rules.high_discount_pct).cast("int"),
        "discount_severity_score": signals.discount_severity(rules),
        "new_user_flag": new,
        "new_user_plus_coupon": ((new == 1) & (F.col("coupon_used_flag") == 1)).cast("int"),
        **signals.threshold_flags(rules),
    }
    renamed = {k: f"_{prefix}{k}" for k in flags}
    df = signal_fact.withColumns({renamed[k]: v for k, v in flags.items()})
    local = config.RuleSet(
        signals=tuple(
            config.Signal(renamed.get(s.column, s.column), s.weight, s.code) for s in rules.signals
        ),
        medium_from=rules.medium_from,
        high_from=rules.high_from,
    )
    return scoring.add_score(df, local, prefix).drop(*renamed.values())


def memo_rule_scores(signal_fact: DataFrame, applied: RuleSet = config.APPLIED_RULES,
                     memo: RuleSet = config.MEMO_RULES) -> DataFrame:
    """Both scores per order: the memo's rule set next to the applied one."""
    df = rescore(rescore(signal_fact, memo, "memo_"), applied, "applied_")
    return df.select(
        "order_id",
        F.col("memo_risk_score").alias("memo_score"),
        F.col("memo_risk_band").alias("memo_band"),
        F.col("memo_reason_1"),
        F.col("memo_reason_2"),
        F.col("memo_reason_3"),
        F.col("applied_risk_score").alias("applied_score"),
        F.col("applied_risk_band").alias("applied_band"),
    )
