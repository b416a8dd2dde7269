"""Runnable jobs: one function per report or job, taking (spark, folder).

Each job reads the raw feeds from ``folder`` (one ``<table>.parquet`` per
feed), builds the warehouse with the default reporting date and returns the
result as a lazy DataFrame. Jobs that store tables write under a new folder
below the session's checkpoint directory and return what they stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import aging, denials, derive, history, kpis, matching, measures, payers, quality, recovery
from claimflow.operators import queue as Q
from claimflow.operators import risk_model, rules, scoring, trends
from claimflow.plans import refresh, rollup
from claimflow.plans.warehouse import Warehouse
from claimflow.session import work_dir
from claimflow.sources import feeds
from claimflow.streaming import feeds as streams

DEFAULT_MERGE_CUTOFF = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)


# Derived facts that jobs combining many reports store once before branching.
CORE_TABLES = ("posted", "payment_facts", "snapshot_facts")


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


def stored_warehouse(spark: SparkSession, folder: str, *keys: str) -> Warehouse:
    """The warehouse with the given derived facts written once and read back."""
    return warehouse(spark, folder).materialize(*(keys or CORE_TABLES))


def rated_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """For one scored report: the denial rates of the payers stored first, a row each."""
    w = warehouse(spark, folder)
    scoring.payer_rates(w)
    return w.materialize("payer_rates")


def scored_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """For the queue and reports that read the scored claims more than once: a refresh that stores them."""
    return refresh.store_scored_claims(spark, warehouse(spark, folder), work_dir(spark, "scored"))


# Sources and sinks ------------------------------------------------------------


def load_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.load_raw_feeds(spark, folder, f"{work_dir(spark, 'quarantine')}/rejected")


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.table_inventory(spark, feeds.read_tables(spark, folder))


def warehouse_export(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.warehouse_export(spark, stored_warehouse(spark, folder), work_dir(spark, "export"), "csv")


def sample_extract(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.sample_extract(warehouse(spark, folder))


# Warehouse derivations --------------------------------------------------------


def current_claims(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).current_claims


def claim_financials(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).financials


def contract_allowed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return derive.contract_allowed_amounts(w.current_claims, w.payer_terms)


def denial_records(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).denials


def warehouse_claims(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).claims


def payment_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).payments


def ar_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).snapshots


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).calendar


def patient_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).patient_ages


def incremental_claim_merge(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return refresh.incremental_claim_merge(
        spark, w.table("claims"), work_dir(spark, "current-claims"), DEFAULT_MERGE_CUTOFF
    )


def provider_directory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.provider_directory_upsert(spark, warehouse(spark, folder), work_dir(spark, "providers"))


def provider_history(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.provider_history(spark, warehouse(spark, folder), work_dir(spark, "provider-history"))


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    claims, _report, _published = refresh.nightly_refresh(
        spark, warehouse(spark, folder), root, f"{root}/_staging"
    )
    return claims


# Executive KPIs ---------------------------------------------------------------


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.executive_summary(warehouse(spark, folder))


def monthly_denial_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_denial_trend(warehouse(spark, folder))


def monthly_billed_paid(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_billed_paid(warehouse(spark, folder))


def open_tasks_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.open_tasks_by_priority(warehouse(spark, folder))


def overdue_followups(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.overdue_followups(warehouse(spark, folder))


def high_priority_actions(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.high_priority_actions(warehouse(spark, folder))


def task_completion(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.task_completion(warehouse(spark, folder))


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_snapshot(stored_warehouse(spark, folder, "posted", "payment_facts"))


def kpi_direction(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_direction(warehouse(spark, folder))


def monthly_claim_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_claim_rollup(warehouse(spark, folder))


# Denials and appeals ----------------------------------------------------------


def denial_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return denials.denial_pareto(warehouse(spark, folder))


def denial_rate_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return denials.denial_rate_by_payer(warehouse(spark, folder))


def denial_rate_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return denials.denial_rate_by_facility(warehouse(spark, folder))


def denial_rate_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    return denials.denial_rate_by_provider(warehouse(spark, folder))


def denied_amount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return denials.denied_amount_by_category(warehouse(spark, folder))


def preventable_denials(spark: SparkSession, folder: str) -> DataFrame:
    return denials.preventable_denials(warehouse(spark, folder))


def appeal_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return denials.appeal_funnel(warehouse(spark, folder))


def recovery_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return denials.recovery_by_payer(warehouse(spark, folder))


def monthly_denials_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return denials.monthly_denials_by_category(warehouse(spark, folder))


def unappealed_denials(spark: SparkSession, folder: str) -> DataFrame:
    return denials.unappealed_denials(warehouse(spark, folder))


def denial_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return denials.denial_worklist(warehouse(spark, folder))


# A/R aging --------------------------------------------------------------------


def aging_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return aging.aging_buckets(warehouse(spark, folder))


def aging_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return aging.aging_by_payer(warehouse(spark, folder))


def aging_claims(spark: SparkSession, folder: str) -> DataFrame:
    return aging.aging_claims(warehouse(spark, folder))


def high_value_aged_claims(spark: SparkSession, folder: str) -> DataFrame:
    return aging.high_value_aged_claims(warehouse(spark, folder))


def aging_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return aging.aging_by_facility(warehouse(spark, folder))


def aging_trend(spark: SparkSession, folder: str) -> DataFrame:
    return aging.aging_trend(warehouse(spark, folder))


def over_90_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    return aging.over_90_share_trend(warehouse(spark, folder))


# Payers -----------------------------------------------------------------------


def payer_volume(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_volume(warehouse(spark, folder))


def payer_payment_speed(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_payment_speed(warehouse(spark, folder))


def payer_denial_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_denial_behavior(warehouse(spark, folder))


def payer_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_outstanding(warehouse(spark, folder))


def payer_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_risk_ranking(warehouse(spark, folder))


def payer_escalations(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_escalations(warehouse(spark, folder))


def payer_top_denial_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_top_denial_reasons(warehouse(spark, folder))


def payer_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_scorecards(stored_warehouse(spark, folder, "posted", "payment_facts"))


def payer_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_risk_bands(stored_warehouse(spark, folder, "posted", "payment_facts"))


def payer_focus(spark: SparkSession, folder: str) -> DataFrame:
    return payers.payer_focus(stored_warehouse(spark, folder, "posted", "payment_facts"))


def underpaid_claims(spark: SparkSession, folder: str) -> DataFrame:
    return payers.underpaid_claims(warehouse(spark, folder))


def approx_payment_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return payers.approx_payment_lag_quantiles(warehouse(spark, folder))


# Data quality -----------------------------------------------------------------


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_row_counts(stored_warehouse(spark, folder))


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_null_keys(stored_warehouse(spark, folder))


def check_negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_negative_amounts(stored_warehouse(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(stored_warehouse(spark, folder))


def check_status_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_status_vocabulary(warehouse(spark, folder))


def check_denial_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_denial_consistency(stored_warehouse(spark, folder, "posted"))


def check_positive_payments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_positive_payments(warehouse(spark, folder))


def check_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_payment_reconciliation(warehouse(spark, folder))


def check_unpaid_with_payments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unpaid_with_payments(warehouse(spark, folder))


def check_aging_math(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_aging_math(warehouse(spark, folder))


def check_bucket_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_bucket_vocabulary(warehouse(spark, folder))


def check_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_date_order(warehouse(spark, folder))


def check_no_future_activity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_no_future_activity(warehouse(spark, folder))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_constraints(stored_warehouse(spark, folder))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    report = quality.validation_report(stored_warehouse(spark, folder))
    return refresh.stored_validation(spark, report, work_dir(spark, "validation"))[0]


# Rules and tasks --------------------------------------------------------------


def rule_high_value_denial(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_high_value_denial(warehouse(spark, folder))


def rule_aging_ar(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_aging_ar(warehouse(spark, folder))


def rule_missing_documentation(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_missing_documentation(warehouse(spark, folder))


def rule_appeal_deadline(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_appeal_deadline(warehouse(spark, folder))


def payer_alert_generation(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.payer_alert_generation(spark, warehouse(spark, folder), work_dir(spark, "alerts"))


def stored_payer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "alerts")
    refresh.payer_alert_generation(spark, warehouse(spark, folder), root)
    return refresh.stored_payer_alerts(spark, root)


def followup_task_generation(spark: SparkSession, folder: str) -> DataFrame:
    w = stored_warehouse(spark, folder, "posted")
    return refresh.followup_task_generation(spark, w, work_dir(spark, "tasks"))


def task_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return rules.task_worklist(warehouse(spark, folder))


def task_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rules.task_summary(warehouse(spark, folder))


def task_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return rules.task_status_matrix(warehouse(spark, folder))


def team_performance(spark: SparkSession, folder: str) -> DataFrame:
    return rules.team_performance(warehouse(spark, folder))


# Scoring and work queue -------------------------------------------------------


def claims_view(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.claims_view(stored_warehouse(spark, folder, "posted"))


def top_open_task(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.top_open_task(warehouse(spark, folder))


def priority_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.priority_scores(rated_warehouse(spark, folder))


def priority_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.priority_drivers(rated_warehouse(spark, folder))


def priority_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.priority_summaries(rated_warehouse(spark, folder))


def next_best_action(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.next_best_action(warehouse(spark, folder))


def scored_claims_table(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.scored_claims_table(scored_warehouse(spark, folder))


def claims_queue(spark: SparkSession, folder: str) -> DataFrame:
    return Q.claims_queue(scored_warehouse(spark, folder))


def queue_facets(spark: SparkSession, folder: str) -> DataFrame:
    return Q.queue_facets(scored_warehouse(spark, folder))


def queue_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.queue_counts(scored_warehouse(spark, folder))


def claim_details(spark: SparkSession, folder: str) -> DataFrame:
    w = stored_warehouse(spark, folder, "posted")
    w = w.with_derived(payer_rates=scoring.rates_of_payers(w.posted))
    return Q.claim_details(refresh.store_scored_claims(spark, w, work_dir(spark, "scored")))


def claim_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return Q.claim_timelines(stored_warehouse(spark, folder, "posted", "payment_facts"))


def tier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.tier_breakdown(rated_warehouse(spark, folder))


def driver_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.driver_breakdown(rated_warehouse(spark, folder))


def priority_insights(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.priority_insights(scored_warehouse(spark, folder))


def recovery_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.recovery_estimate(rated_warehouse(spark, folder))


def recovery_workload(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.recovery_workload(scored_warehouse(spark, folder))


def recovery_preview(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.recovery_preview(rated_warehouse(spark, folder))


def recovery_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.recovery_scenarios(rated_warehouse(spark, folder))


# Sliceable measures and report tables -----------------------------------------


def financial_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.financial_measures(warehouse(spark, folder))


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.quality_measures(warehouse(spark, folder))


def denial_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.denial_measures(warehouse(spark, folder))


def task_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.task_measures(warehouse(spark, folder))


def denial_rate_mom(spark: SparkSession, folder: str) -> DataFrame:
    return measures.denial_rate_mom(warehouse(spark, folder))


def payer_risk_measure(spark: SparkSession, folder: str) -> DataFrame:
    return measures.payer_risk_measure(warehouse(spark, folder))


def priority_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.priority_measures(rated_warehouse(spark, folder))


def recoverable_revenue_measure(spark: SparkSession, folder: str) -> DataFrame:
    return measures.recoverable_revenue_measure(rated_warehouse(spark, folder))


def top_payers_by_denied(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_payers_by_denied(warehouse(spark, folder))


def risk_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return measures.risk_by_facility(warehouse(spark, folder))


def claim_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return measures.claim_status_distribution(warehouse(spark, folder))


def ar_overview(spark: SparkSession, folder: str) -> DataFrame:
    return measures.ar_overview(warehouse(spark, folder))


def unappealed_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return measures.unappealed_by_payer(warehouse(spark, folder))


def denial_reason_detail(spark: SparkSession, folder: str) -> DataFrame:
    return measures.denial_reason_detail(warehouse(spark, folder))


def preventable_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.preventable_mix_by_month(warehouse(spark, folder))


def top_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_category_trend(warehouse(spark, folder))


# The past, matches and trends --------------------------------------------------


def receivables_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.receivables_history(warehouse(spark, folder))


def receivables_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    return history.receivables_rollforward(warehouse(spark, folder))


def claims_by_provider_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.claims_by_provider_history(warehouse(spark, folder))


def duplicate_claims(spark: SparkSession, folder: str) -> DataFrame:
    return matching.duplicate_claims(warehouse(spark, folder))


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    return matching.reversal_matching(warehouse(spark, folder).table("remittances"))


def time_to_payment_curves(spark: SparkSession, folder: str) -> DataFrame:
    return trends.time_to_payment_curves(stored_warehouse(spark, folder, "posted"))


def denial_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return trends.denial_rate_shifts(warehouse(spark, folder))


def denial_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model and store it, then score new claims with the stored one."""
    claims = warehouse(spark, folder).table("claims")
    model = risk_model.fit_denial_model(claims)
    if model is not None:
        path = f"{work_dir(spark, 'denial-model')}/model"
        model.save(path)
        model = PipelineModel.load(path)
    return risk_model.denial_risk_scores(claims, model)


def monthly_rollup_update(spark: SparkSession, folder: str) -> DataFrame:
    """Store the roll-up of what arrived before the cutoff, then update it with the rest as one batch."""
    w, root = warehouse(spark, folder), work_dir(spark, "monthly-rollup")
    feeds_by_age = {name: w.table(name) for name in ("claims", "denial_notices")}
    late = F.col("received_at") >= F.lit(DEFAULT_MERGE_CUTOFF)
    rollup.update_monthly_rollup(w.with_tables(**{k: df.where(~late) for k, df in feeds_by_age.items()}), root)
    return rollup.update_monthly_rollup(w.with_tables(**{k: df.where(late) for k, df in feeds_by_age.items()}), root)


def distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{work_dir(spark, 'patient-summaries')}/summaries"
    rollup.patient_summaries(warehouse(spark, folder)).write.parquet(path)
    return rollup.distinct_patients(spark.read.parquet(path))


# Streams ----------------------------------------------------------------------


def claim_feed_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "claim-stream")
    return streams.claim_feed_stream_upsert(
        spark, f"{folder.rstrip('/')}/claims.parquet", f"{run}/table", f"{run}/checkpoint"
    )


def remittance_stream_posting(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "remit-stream")
    known = warehouse(spark, folder).current_claims
    return streams.remittance_stream_posting(
        spark, f"{folder.rstrip('/')}/remittances.parquet", known, f"{run}/posted", f"{run}/checkpoint"
    )


def daily_cash_posting(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "cash-stream")
    return streams.daily_cash_posting(
        spark, f"{folder.rstrip('/')}/remittances.parquet", f"{run}/daily", f"{run}/checkpoint"
    )
