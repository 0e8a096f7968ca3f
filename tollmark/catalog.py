"""Registry of queries and entry points by name. Each takes ``(spark, source)`` and keyword parameters."""

from collections.abc import Callable

from tollmark.jobs import (
    extracts,
    incremental,
    loads,
    month_close,
    scheduled,
    settlements,
    statements,
)
from tollmark.models import contracts, demand, misuse, recommendations, segments
from tollmark.models import orders as order_models
from tollmark.plans.billing import audits as billing_audits
from tollmark.plans.billing import billable, retention, statuses, unbilled
from tollmark.plans.estimates import audiences
from tollmark.plans.estimates import charges as charge_estimates
from tollmark.plans.ledger import charges, disputes, refunds
from tollmark.plans.orders import fields, funnel, logistics, lookups
from tollmark.plans.parking import affinity, completeness, feed, partners, revenue
from tollmark.plans.quality import integrity
from tollmark.plans.replacements import audits as replacement_audits
from tollmark.plans.replacements import billing, cohorts, eligibility, orders, origin
from tollmark.plans.subscriptions import activations, cards, chains, identity, lifetimes
from tollmark.streaming import cards as card_streams
from tollmark.streaming import gates, usage
from tollmark.streaming import orders as order_streams


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


REPORTS = _index_by_name(
    revenue.parking_revenue,
    revenue.parking_revenue_rollup,
    revenue.top_merchants_by_group,
    feed.parking_feed,
    partners.partner_base,
    partners.partner_parking_spend,
    completeness.month_coverage,
    completeness.merchant_month_gaps,
    completeness.late_posting_profile,
    completeness.authorization_reconciliation,
    completeness.merchant_volume_anomalies,
    affinity.merchant_pair_affinity,
    charges.transaction_sequence,
    charges.subscription_rolling_spend,
    disputes.double_charges,
    disputes.charges_outside_subscription,
    refunds.refund_matching,
    billable.billable_tags,
    billable.sponsor_monthly_statement,
    billing_audits.billing_activation_audit,
    billing_audits.dormant_billable_tags,
    billing_audits.billable_tags_outside_offer,
    unbilled.unbilled_sponsored_use,
    retention.billable_tag_movement,
    retention.billing_retention_cohorts,
    statuses.tag_status_periods,
    statuses.tag_status_projection,
    funnel.order_funnel,
    funnel.funnel_conversion,
    fields.order_exemption_flags,
    logistics.delivery_lead_times,
    logistics.unactivated_tag_backlog,
    logistics.order_tag_choice,
    lookups.order_activation_asof,
    lookups.order_token_asof,
    orders.approved_orders,
    origin.subscription_origin,
    orders.replacement_orders,
    eligibility.card_at_order,
    eligibility.replacement_eligibility,
    billing.replacement_fees,
    billing.replacement_billing,
    replacement_audits.replacement_lookback,
    replacement_audits.sponsor_fee_replay,
    replacement_audits.replaced_subscription_mismatches,
    replacement_audits.replacement_booking_changes,
    cohorts.replacement_cohorts,
    cohorts.cohort_replacement_curve,
    activations.activation_base,
    activations.latest_activation_per_tag,
    activations.overlapping_tag_activations,
    lifetimes.daily_live_subscriptions,
    lifetimes.subscription_survival_curve,
    lifetimes.contract_lifetime_summary,
    chains.replacement_tag_pairs,
    chains.plan_changes_at_replacement,
    chains.chain_root_audit,
    chains.chain_current_subscription,
    identity.customer_identity_clusters,
    cards.card_offer_coverage,
    integrity.source_key_profile,
    integrity.orphan_reference_audit,
)

ESTIMATES = _index_by_name(
    audiences.approx_monthly_subscribers,
    audiences.approx_rolling_reach,
    audiences.approx_group_overlap,
    charge_estimates.approx_ticket_quantiles,
    charge_estimates.approx_heavy_subscriptions,
)

JOBS = _index_by_name(
    scheduled.job_billable_tags,
    scheduled.job_order_funnel,
    scheduled.daily_export_run,
    extracts.billable_tags_weekly_export,
    extracts.billable_tags_backfill,
    extracts.capped_history_export,
    extracts.funnel_export_changes,
    loads.billing_snapshot_load,
    loads.order_validation,
    incremental.replacement_history_refresh,
    incremental.tag_state_upsert,
    incremental.parking_revenue_incremental,
    month_close.replacement_month_close,
    settlements.operator_settlement_export,
    statements.customer_monthly_statements,
)

STREAMS = _index_by_name(
    gates.stream_parking_feed,
    gates.stream_merchant_hourly,
    gates.stream_settlement_match,
    gates.stream_velocity_alerts,
    usage.stream_subscription_totals,
    usage.stream_trip_sessions,
    card_streams.stream_current_token,
    order_streams.stream_order_progress,
)

MODELS = _index_by_name(
    order_models.activation_propensity,
    order_models.delivery_time_estimate,
    contracts.contract_churn_risk,
    contracts.replacement_risk,
    demand.merchant_demand_forecast,
    segments.usage_segments,
    recommendations.merchant_recommendations,
    misuse.tag_misuse_scores,
)

QUERIES = REPORTS | ESTIMATES | JOBS | STREAMS | MODELS

# Scheduler entry points. These require explicit dates and paths, or read files instead of the source tables.
ENTRY_POINTS = _index_by_name(
    scheduled.export_billable_tags,
    scheduled.export_order_funnel,
    scheduled.run_daily_exports,
    loads.ingest_billing_files,
    month_close.close_replacement_months,
    settlements.export_operator_settlements,
)
