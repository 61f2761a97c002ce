"""Every named query of the library, by name.

Each entry takes (spark, folder holding the tables) and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adledger.jobs import analytics, cleanup, history, intake, kpis, profiles, streams, uploads

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "daily_kpis": kpis.daily_kpis,
    "daily_order_totals": kpis.daily_order_totals,
    "daily_class_split": kpis.daily_class_split,
    "daily_ad_totals": kpis.daily_ad_totals,
    "blend_orders_ads": kpis.blend_orders_ads,
    "blended_cpa": kpis.blended_cpa,
    "roas": kpis.roas,
    "conv_to_order_pct": kpis.conv_to_order_pct,
    "aov": kpis.aov,
    "filter_run_date": kpis.filter_run_date,
    "filter_campaign_level": kpis.filter_campaign_level,
    "order_amount": kpis.order_amount_bdt,
    "flag_successful_order": kpis.successful_order_flags,
    "classify_order": kpis.order_classes,
    "detect_header_row": intake.detect_header_row,
    "scan_ads_reports": intake.scan_ads_reports,
    "scan_ads_workbooks": intake.scan_ads_workbooks,
    "scan_order_reports": intake.scan_order_reports,
    "resolve_ad_headers": intake.resolve_ad_headers,
    "resolve_order_headers": intake.resolve_order_headers,
    "parse_report_numbers": intake.parse_report_numbers,
    "coerce_report_dates": intake.coerce_report_dates,
    "convert_spend": intake.convert_spend,
    "convert_unit_costs": intake.convert_unit_costs,
    "pick_conversations": intake.pick_conversations,
    "gate_campaign_metrics": intake.gate_campaign_metrics,
    "flag_prospecting": intake.flag_prospecting,
    "normalize_ads_reports": intake.normalize_ads_reports,
    "normalize_order_reports": intake.normalize_order_reports,
    "validate_ad_rows": intake.validate_ad_rows,
    "validate_order_rows": intake.validate_order_rows,
    "upsert_ads_table": uploads.upsert_ads_table,
    "upsert_orders_table": uploads.upsert_orders_table,
    "restate_kpis_at_rate": uploads.restate_kpis_at_rate,
    "upsert_daily_kpis": uploads.upsert_daily_kpis,
    "land_raw_reports": uploads.land_raw_reports,
    "ingest_upload_batch": uploads.ingest_upload_batch,
    "nightly_recompute": uploads.nightly_recompute,
    "kpi_backfill": uploads.kpi_backfill,
    "touched_dates": uploads.touched_dates,
    "moved_orders": uploads.moved_orders,
    "latest_order_versions": uploads.latest_order_versions,
    "emptied_kpi_dates": uploads.emptied_kpi_dates,
    "order_day_revisions": history.order_day_revisions,
    "order_status_changes": history.order_status_changes,
    "retract_uploads": history.retract_uploads,
    "kpi_sources": history.kpi_sources,
    "merge_double_entries": cleanup.merge_double_entries,
    "missing_ad_days": cleanup.missing_ad_days,
    "plan_campaign_budgets": analytics.plan_campaign_budgets,
    "late_cancellations": uploads.late_cancellations,
    "prospecting_spend_split": uploads.prospecting_spend_split,
    "account_daily_spend": uploads.account_daily_spend,
    "campaign_spend_by_account": uploads.campaign_spend_by_account,
    "ingest_summary": uploads.ingest_summary,
    "infer_run_date": uploads.infer_run_date,
    "replay_upload_history": uploads.replay_upload_history,
    "campaign_daily_metrics": analytics.campaign_daily_metrics,
    "campaign_revenue_share": analytics.campaign_revenue_share,
    "top_campaigns_by_spend": analytics.top_campaigns_by_spend,
    "kpi_rolling_7d": analytics.kpi_rolling_7d,
    "kpi_monthly_rollup": analytics.kpi_monthly_rollup,
    "green_streaks": analytics.green_streaks,
    "daily_status_mix": analytics.daily_status_mix,
    "kpi_anomaly_days": analytics.kpi_anomaly_days,
    "order_status_values": analytics.order_status_values,
    "approx_daily_conversations": analytics.approx_daily_conversations,
    "approx_order_amount_quantiles": analytics.approx_order_amount_quantiles,
    "daily_orders_forecast": analytics.daily_orders_forecast,
    "kpi_week_over_week": analytics.kpi_week_over_week,
    "duplicate_report_lines": profiles.duplicate_report_lines,
    "report_total_check": profiles.report_total_check,
    "late_report_rows": profiles.late_report_rows,
    "header_spelling_profile": profiles.header_spelling_profile,
    "levelless_ads_files": profiles.levelless_ads_files,
    "ads_hierarchy_check": profiles.ads_hierarchy_check,
    "report_upload_audit": profiles.report_upload_audit,
    "stream_report_ingest": streams.stream_report_ingest,
    "stream_orders_upsert": streams.stream_orders_upsert,
}
