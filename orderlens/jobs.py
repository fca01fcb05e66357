"""Published results, one function each, taking ``(spark, input_root)``.

``input_root`` is the folder holding the nine raw inputs as
``<name>.parquet``.  Each function returns a lazy DataFrame (jobs that write
tables run their writes and return one row per table written).  Jobs that
write, checkpoint or keep streaming progress use the folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import APPLIED_RULES
from orderlens.operators import approx, cleaning, coordination, rings, rollups, sampling, scoring, signals
from orderlens.plans import (
    alarms,
    batch,
    combinations,
    controls,
    coupon_terms,
    forecast,
    losses,
    memo,
    models,
    outcomes,
    patterns,
    quality,
    queue,
    review,
    segments,
    signal_tables,
    validation,
    views,
    weekly,
)
from orderlens.plans import fact as fact_plan
from orderlens.plans.backtest import cutoff_table, order_time_fact, order_time_scores
from orderlens.session import run_folder, stored
from orderlens.sources.product_feed import flatten_product_feed
from orderlens.sources.tables import INPUT_NAMES, RawInputs, load_inputs, name_columns, read_input


def _inputs(spark: SparkSession, root: str) -> RawInputs:
    return load_inputs(spark, root)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return fact_plan.scored_orders(_inputs(spark, root))


# Landing and cleaning -------------------------------------------------------


def land_raw_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Land the nine inputs as typed tables in a fresh folder; rows per input."""
    return batch.land_raw_inputs(spark, root, run_folder(spark, "landed"))


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_orders(_inputs(spark, root).orders)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_users(_inputs(spark, root).users)


def clean_sessions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_sessions(_inputs(spark, root).sessions)


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return flatten_product_feed(_inputs(spark, root).product_feed)


def coupon_lookup(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.coupon_lookup(_inputs(spark, root).coupons)


# Rollups --------------------------------------------------------------------


def order_item_rollup(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.item_rollup(_inputs(spark, root))


def order_top_category(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.top_category(_inputs(spark, root))


def payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.payment_rollup(_inputs(spark, root).payments)


def refund_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.refund_rollup(_inputs(spark, root).refunds)


def shipment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.shipment_rollup(_inputs(spark, root).shipments)


# Signals --------------------------------------------------------------------


def order_discount_signals(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.order_discount_signals(_inputs(spark, root))


def new_user_signals(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.new_user_signals(_inputs(spark, root))


def user_coupon_repeat(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.user_coupon_repeat(_inputs(spark, root))


def device_coupon_reuse(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.device_coupon_reuse(_inputs(spark, root))


def refund_history_signal(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.refund_history_signal(_inputs(spark, root))


def pincode_rto_signal(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.pincode_rto_signal(_inputs(spark, root))


def pincode_reuse_signal(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.pincode_reuse_signal(_inputs(spark, root))


def device_reuse_signal(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.device_reuse_signal(_inputs(spark, root))


def net_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.net_amount_outliers(_inputs(spark, root))


def category_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return signal_tables.category_amount_stats(_inputs(spark, root))


# Fact, score, queue -----------------------------------------------------------


def fact_orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    return fact_plan.fact_orders_enriched(_inputs(spark, root))


def validate_fact(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the fact (cleaned orders × coupon lookup rows, with scores)."""
    inputs = _inputs(spark, root)
    scored = fact_plan.scored_orders(inputs).select("order_id", "coupon_id", "risk_score")
    fact = scored.join(cleaning.coupon_lookup(inputs.coupons), "coupon_id", "left")
    return validation.validate_fact(fact)


def order_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).select("order_id", "risk_score", "risk_band", "reason_1", "reason_2", "reason_3")


def order_reason_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Each order's top reasons with the measured value behind each."""
    pairs = [c for i in (1, 2, 3) for c in (f"reason_{i}", f"evidence_{i}")]
    return scoring.with_evidence(_scored(spark, root)).select("order_id", *pairs)


def recommended_action(spark: SparkSession, root: str) -> DataFrame:
    return queue.with_action(_scored(spark, root)).select("order_id", "risk_band", "recommended_action")


def investigation_queue(spark: SparkSession, root: str) -> DataFrame:
    return queue.investigation_queue(_scored(spark, root))


def queue_top_1000(spark: SparkSession, root: str) -> DataFrame:
    return queue.queue_head(_scored(spark, root), 1000)


def top_queue_examples(spark: SparkSession, root: str) -> DataFrame:
    return queue.queue_head(_scored(spark, root), 5).select(
        "rank", "order_id", "risk_score", "risk_band", "reason_1", "reason_2", "reason_3", "recommended_action"
    )


def queue_summary(spark: SparkSession, root: str) -> DataFrame:
    return queue.queue_summary(_scored(spark, root))


# Weekly -----------------------------------------------------------------------


def user_risk_weekly(spark: SparkSession, root: str) -> DataFrame:
    return weekly.user_risk_weekly(_scored(spark, root))


def kpi_weekly(spark: SparkSession, root: str) -> DataFrame:
    return weekly.kpi_weekly(weekly.user_risk_weekly(_scored(spark, root)))


def weekly_refund_trend(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_refund_trend(kpi_weekly(spark, root))


def weekly_kpi_changes(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_kpi_changes(kpi_weekly(spark, root))


def weekly_band_metrics(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_band_metrics(_scored(spark, root))


def conversion_guardrails_weekly(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    return weekly.conversion_guardrails_weekly(
        cleaning.clean_sessions(inputs.sessions), fact_plan.orders_with_rollups(inputs, ("payments",))
    )


def order_status_mix_weekly(spark: SparkSession, root: str) -> DataFrame:
    return weekly.order_status_mix_weekly(fact_plan.orders_with_rollups(_inputs(spark, root), ("payments",)))


def repeat_refund_guardrail_weekly(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    return weekly.repeat_refund_guardrail_weekly(cleaning.clean_orders(inputs.orders), inputs.refunds)


# Losses -----------------------------------------------------------------------


def loss_concentration(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    orders = fact_plan.orders_with_rollups(inputs, ("refunds", "shipments")).withColumns(signals.order_flags(APPLIED_RULES))
    return losses.loss_concentration(orders, cleaning.clean_users(inputs.users))


def segment_deep_dive(spark: SparkSession, root: str) -> DataFrame:
    return losses.segment_deep_dive(_scored(spark, root))


def payment_refund_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    return losses.payment_refund_reconciliation(cleaning.clean_orders(inputs.orders), inputs.payments, inputs.refunds)


def coupon_eligibility_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Orders that used a coupon outside its dates, cart value, account age or category."""
    inputs = _inputs(spark, root)
    orders = cleaning.clean_orders(inputs.orders).join(signal_tables.new_user_signals(inputs).select("order_id", "days_since_signup"), "order_id")
    return coupon_terms.coupon_eligibility_breaches(orders, fact_plan.order_lines(inputs), inputs.coupons)


# Patterns and views -----------------------------------------------------------


def coupon_patterns(spark: SparkSession, root: str) -> DataFrame:
    return patterns.coupon_patterns(_scored(spark, root))


def pincode_patterns(spark: SparkSession, root: str) -> DataFrame:
    return patterns.pincode_patterns(_scored(spark, root))


def device_patterns(spark: SparkSession, root: str) -> DataFrame:
    return patterns.device_patterns(_scored(spark, root))


def patterns_summary(spark: SparkSession, root: str) -> DataFrame:
    return patterns.patterns_summary(_scored(spark, root))


def top_pattern_per_type(spark: SparkSession, root: str) -> DataFrame:
    return patterns.top_pattern_per_type(_scored(spark, root))


def top_coupons_by_risk(spark: SparkSession, root: str) -> DataFrame:
    return patterns.top_coupons_by_risk(_scored(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.executive_summary(_scored(spark, root))


def risk_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return views.risk_by_payment_method(_scored(spark, root))


def payment_method_risk(spark: SparkSession, root: str) -> DataFrame:
    return views.payment_method_risk(_scored(spark, root))


def risk_by_channel(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    return views.risk_by_channel(fact_plan.with_session(fact_plan.scored_orders(inputs), inputs))


def risk_by_device(spark: SparkSession, root: str) -> DataFrame:
    return views.risk_by_device(_scored(spark, root))


def risk_by_coupon(spark: SparkSession, root: str) -> DataFrame:
    return views.risk_by_coupon(_scored(spark, root))


def controls_impact(spark: SparkSession, root: str) -> DataFrame:
    return views.controls_impact(_scored(spark, root))


def risk_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return views.risk_band_distribution(_scored(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return views.headline_kpis(_scored(spark, root))


def reason_frequency(spark: SparkSession, root: str) -> DataFrame:
    return views.reason_frequency(_scored(spark, root))


def savings_estimate(spark: SparkSession, root: str) -> DataFrame:
    return views.savings_estimate(fact_plan.orders_with_rollups(_inputs(spark, root), ("refunds",)))


# Batch outputs ---------------------------------------------------------------


def risk_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly batch into a fresh output folder; rows per written table."""
    return batch.risk_batch_run(_inputs(spark, root), run_folder(spark, "risk-batch"))


def dashboard_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the dashboard tables into a fresh output folder; rows per sheet."""
    return batch.dashboard_export(_inputs(spark, root), run_folder(spark, "dashboard"))


# Data quality -----------------------------------------------------------------


def input_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the raw inputs as stored (no stripping)."""
    return quality.input_quality_report({name: name_columns(read_input(spark, root, name), name) for name in INPUT_NAMES})


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    return quality.late_arrival_audit(inputs.sessions, inputs.payments)



# Rescoring, segments, rings ---------------------------------------------------


def memo_rule_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every order scored under the memo's printed rule set next to the applied one."""
    return memo.memo_rule_scores(fact_plan.signal_fact(_inputs(spark, root)))


def segment_risk_cube(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    return segments.segment_risk_cube(fact_plan.with_session(fact_plan.scored_orders(inputs), inputs))


def device_user_rings(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    return rings.device_user_rings(cleaning.clean_users(inputs.users), cleaning.clean_sessions(inputs.sessions))


def coordinated_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that several shared devices and postcodes tie together."""
    inputs = _inputs(spark, root)
    users, sessions, orders = cleaning.clean_users(inputs.users), cleaning.clean_sessions(inputs.sessions), cleaning.clean_orders(inputs.orders)
    return coordination.coordinated_account_groups(coordination.identifier_links(users, sessions, orders))


def ring_risk_rollup(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    found = rings.device_user_rings(cleaning.clean_users(inputs.users), cleaning.clean_sessions(inputs.sessions))
    return rings.ring_risk_rollup(found, fact_plan.scored_orders(inputs))


# Approximate screens and sampling ----------------------------------------------


def approx_device_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.device_users_estimate(_inputs(spark, root).sessions)


def approx_weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.weekly_active_users_estimate(_inputs(spark, root).sessions)


def approx_net_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    orders = fact_plan.orders_with_rollups(_inputs(spark, root), ("top_category",))
    return approx.amount_quantiles(orders, "top_category", "net_amount")


def band_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    """Orders kept with probability 1 (High), 0.1 (Medium), 0.01 (Low), weighted by 1 / probability."""
    scored = _scored(spark, root).select("order_id", "risk_band")
    kept = sampling.stratified_sample(scored, "order_id", "risk_band", {"High": 1.0, "Medium": 0.1, "Low": 0.01})
    return kept.select("order_id", "risk_band", "sample_weight")


# Models and controls -------------------------------------------------------------


def refund_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.refund_risk_model(_inputs(spark, root), run_folder(spark, "refund-model"))


def rto_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.rto_risk_model(_inputs(spark, root), run_folder(spark, "rto-model"))


def control_treatment_loss(spark: SparkSession, root: str) -> DataFrame:
    """Refund and return loss of hash-assigned control and treatment accounts, and their difference."""
    orders = fact_plan.orders_with_rollups(_inputs(spark, root), ("refunds", "shipments"))
    return controls.control_treatment_loss(orders)


def experiment_arms(spark: SparkSession, root: str) -> DataFrame:
    """Control or treatment for every account, the same for accounts that share devices."""
    return controls.experiment_arms(cleaning.clean_users(_inputs(spark, root).users), device_user_rings(spark, root))


def order_time_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Loss caught and good orders hit at every score cutoff, scoring orders when they are placed.

    The score of every order stays in a folder of its own below the checkpoint folder.
    """
    return cutoff_table(stored(order_time_scores(_inputs(spark, root)), "order-time-scores"))


def monthly_loss_prevented(spark: SparkSession, root: str) -> DataFrame:
    """Fraud loss per month, how much of it the recommended controls would have prevented, and the good orders they'd have hit."""
    return outcomes.monthly_loss_prevented(order_time_scores(_inputs(spark, root)))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """For every score the probability that an order goes bad, beside what the latest orders did.

    The probability of every order stays in a folder of its own below the checkpoint folder.
    """
    scores = stored(order_time_scores(_inputs(spark, root)), "order-time-scores")
    calibration = outcomes.score_calibration(scores)
    stored(outcomes.bad_probabilities(scores, calibration), "order-bad-probability")
    return calibration


# Planning and watching ------------------------------------------------------------


def kpi_alarms_daily(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which refunds, returns, payment failures or cancellations climbed above their usual rate."""
    return alarms.kpi_alarms_daily(fact_plan.orders_with_rollups(_inputs(spark, root), ("payments", "refunds", "shipments")))


def refund_forecast_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Refunds of each order week so far, and those still to be expected."""
    inputs = _inputs(spark, root)
    return forecast.refund_forecast_weekly(cleaning.clean_orders(inputs.orders), inputs.refunds)


def risky_attribute_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of coupon, postcode, payment method, channel, device type and category that go bad unusually often."""
    inputs = _inputs(spark, root)
    orders = fact_plan.orders_with_rollups(inputs, ("top_category", "refunds", "shipments")).withColumns(signals.order_flags(APPLIED_RULES))
    return combinations.risky_attribute_combinations(fact_plan.with_session(orders, inputs))


def trial_sample_size(spark: SparkSession, root: str) -> DataFrame:
    """How many rings of accounts, and weeks, a trial of each planned control needs."""
    fact = order_time_fact(_inputs(spark, root)).select("user_id", "order_ts", "risk_band", "bad", *controls.TRIAL_SIGNALS)
    fact = stored(fact, "trial-orders")
    return controls.trial_sample_size(fact, experiment_arms(spark, root))


def weekly_review_plan(spark: SparkSession, root: str) -> DataFrame:
    """The flagged orders to check each week, so that half the time that all would take covers the most expected loss."""
    columns = ("order_id", "order_ts", "net_amount", "risk_score", "risk_band", "reason_1", "reason_2", "reason_3", "bad")
    fact = stored(order_time_fact(_inputs(spark, root)).select(*columns), "review-orders")
    chances = outcomes.score_calibration(fact).select("risk_score", "bad_probability")
    return review.weekly_review_plan(fact.join(F.broadcast(chances), "risk_score", "left"))
