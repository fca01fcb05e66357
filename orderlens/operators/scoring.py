"""Explainable score, band, top three reasons and the recommended action.

All of it is column arithmetic on one row, kept inside the JVM.  The
expressions are generated as Spark SQL text from the rule set, so a rule set
with any number of signals becomes one parsed expression rather than
hundreds of individually built column objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens import config
from orderlens.config import RuleSet


def contribution_sql(signal: config.Signal) -> str:
    """weight × signal clipped to [0, 1] (null as 0), rounded to 6 decimals."""
    v = f"least(greatest(coalesce(cast(`{signal.column}` as double), 0D), 0D), 1D)"
    return f"round({float(signal.weight)}D * {v}, 6)"


def score_sql(rules: RuleSet) -> str:
    """Sum of contributions, rounded half to even, clipped to 0-100; not divided by the weight sum."""
    total = " + ".join(contribution_sql(s) for s in rules.signals)
    return f"cast(least(greatest(rint(round({total}, 6)), 0D), 100D) as int)"


def reasons_sql(rules: RuleSet) -> str:
    """Reason codes sorted by contribution (largest first), ties in rule order, positives only."""
    entries = ", ".join(
        f"named_struct('neg', -({contribution_sql(s)}), 'pos', {i}, 'code', '{s.code}')"
        for i, s in enumerate(rules.signals)
    )
    return f"transform(array_sort(filter(array({entries}), e -> e.neg < 0D)), e -> e.code)"


def band_sql(score_col: str, rules: RuleSet) -> str:
    """Low below ``medium_from``, Medium below ``high_from``, else High."""
    return (
        f"CASE WHEN `{score_col}` >= {rules.high_from} THEN 'High' "
        f"WHEN `{score_col}` >= {rules.medium_from} THEN 'Medium' ELSE 'Low' END"
    )


def add_score(fact: DataFrame, rules: RuleSet = config.APPLIED_RULES, prefix: str = "") -> DataFrame:
    """Add ``{prefix}risk_score``, ``risk_band`` and ``reason_1..3``; absent signals count as 0."""
    present = set(fact.columns)
    missing = {s.column: F.lit(0.0) for s in rules.signals if s.column not in present}
    df = fact.withColumns(missing) if missing else fact
    score = f"{prefix}risk_score"
    df = df.withColumns({score: F.expr(score_sql(rules)), "_reasons": F.expr(reasons_sql(rules))})
    df = df.withColumns(
        {
            f"{prefix}risk_band": F.expr(band_sql(score, rules)),
            **{f"{prefix}reason_{i + 1}": F.expr(f"coalesce(get(_reasons, {i}), '')") for i in range(3)},
        }
    )
    return df.drop("_reasons")


def action_sql(band_col: str = "risk_band", reasons: tuple[str, str, str] = ("reason_1", "reason_2", "reason_3")) -> str:
    """First matching control rule, reading only the band and the three reasons."""
    rs = "array(" + ", ".join(f"`{r}`" for r in reasons) + ")"

    def has(*codes: str) -> str:
        return f"arrays_overlap({rs}, array({', '.join(repr(c) for c in codes)}))"

    b = f"`{band_col}`"
    return (
        f"CASE WHEN {b} = 'High' AND {has('DEVICE_REUSE', 'PINCODE_REUSE')} AND {has('NEW_USER_COUPON', 'NEW_USER')} "
        f"THEN '{config.HOLD_FOR_MANUAL_REVIEW}' "
        f"WHEN {b} = 'High' AND {has('PAYMENT_FAIL_SPIKE')} THEN '{config.CALL_VERIFICATION}' "
        f"WHEN {b} = 'High' AND {has('HIGH_RTO_PINCODE')} AND {has('COD_ORDER')} "
        f"THEN '{config.OTP_ADDRESS_CONFIRMATION}' "
        f"WHEN {b} = 'High' THEN '{config.MANUAL_REVIEW}' "
        f"WHEN {b} = 'Medium' AND {has('HIGH_DISCOUNT', 'NEW_USER_COUPON')} THEN '{config.SOFT_FRICTION_OTP}' "
        f"WHEN {b} = 'Medium' THEN '{config.MONITOR}' "
        f"ELSE '{config.ALLOW}' END"
    )


def recommended_action(
    band_col: str = "risk_band", reasons: tuple[str, str, str] = ("reason_1", "reason_2", "reason_3")
) -> Column:
    """First matching control rule from the band and the three reasons only."""
    return F.expr(action_sql(band_col, reasons))


def with_evidence(scored: DataFrame) -> DataFrame:
    """``scored`` with ``evidence_1`` to ``evidence_3``: the measured value behind each top reason, null without one."""

    def evidence(reason: str) -> Column:
        return F.coalesce(*[F.when(F.col(reason) == code, F.col(column).cast("double")) for code, column in config.EVIDENCE.items()])

    return scored.withColumns({f"evidence_{i}": evidence(f"reason_{i}") for i in (1, 2, 3)})
