"""Spark queries against their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_dir
from kilowatt.operators import pricing as P
from kilowatt.operators import sessions as S
from kilowatt.operators import features as FT
from kilowatt.operators import monitoring as M
from kilowatt.operators import panel as PN
from kilowatt.operators import panel_reports as PR
from kilowatt.operators import zones as Z
from kilowatt.operators import session_reports as R
from kilowatt.operators import backtest as BT
from kilowatt.operators import charging_plan as CP
from kilowatt.operators import drift as DR
from kilowatt.operators import peak_events as PE
from kilowatt.operators import price_response as PP
from kilowatt.operators import site_reports as SR
from kilowatt.operators import stations as ST
from kilowatt.operators import zone_neighbours as ZN
from kilowatt.plans import forecast_jobs as FJ
from kilowatt.plans import monitoring_jobs as MJ
from kilowatt.plans import panel_jobs as PJ
from kilowatt.plans import ingest_jobs, session_jobs, session_report_jobs as RJ, tariff_jobs

ROUNDED_TOTALS = {"tariff_summary", "period_summary", "monitoring_summary"}

CASES = {
    "peak_events": (PJ.peak_events, PE.PEAK_EVENTS_SQL),
    "demand_drift": (FJ.demand_drift, DR.DEMAND_DRIFT_SQL),
    "live_zone_tariff": (ingest_jobs.live_zone_tariff, P.ZONE_TARIFF_SQL),
    "session_ingest": (session_jobs.clean, S.SESSION_INGEST_SQL),
    "parse_session_times": (session_jobs.parse_session_times, S.PARSE_SESSION_TIMES_SQL),
    "cleaning_audit": (session_jobs.cleaning_audit, S.CLEANING_AUDIT_SQL),
    "session_quarantine": (session_jobs.session_quarantine, S.SESSION_QUARANTINE_SQL),
    "session_calendar": (session_jobs.session_calendar, S.SESSION_CALENDAR_SQL),
    "queue_length_proxy": (session_jobs.queue_length_proxy, S.QUEUE_LENGTH_PROXY_SQL),
    "distinct_sites": (session_jobs.distinct_sites, S.DISTINCT_SITES_SQL),
    "demand_profile": (tariff_jobs.demand_profile, P.DEMAND_PROFILE_SQL),
    "tariff_schedule": (tariff_jobs.schedule, P.TARIFF_SCHEDULE_SQL),
    "site_tariff_schedule": (tariff_jobs.site_tariff_schedule, P.SITE_TARIFF_SCHEDULE_SQL),
    "station_tariff_schedule": (tariff_jobs.station_tariff_schedule, P.STATION_TARIFF_SCHEDULE_SQL),
    "tariff_summary": (tariff_jobs.tariff_summary, P.TARIFF_SUMMARY_SQL),
    "hourly_tariff": (tariff_jobs.hourly_tariff, P.HOURLY_TARIFF_SQL),
    "period_revenue_change": (tariff_jobs.period_revenue_change, P.PERIOD_REVENUE_CHANGE_SQL),
    "utilization_shift": (tariff_jobs.utilization_shift, P.UTILIZATION_SHIFT_SQL),
    "multiplier_grid": (tariff_jobs.multiplier_grid, P.MULTIPLIER_GRID_SQL),
    "offpeak_uplift": (tariff_jobs.offpeak_uplift, P.OFFPEAK_UPLIFT_SQL),
    "period_summary": (RJ.period_summary, R.PERIOD_SUMMARY_SQL),
    "hourly_demand": (RJ.hourly_demand, R.HOURLY_DEMAND_SQL),
    "peak_hour": (RJ.peak_hour, R.PEAK_HOUR_SQL),
    "weekday_site_demand": (RJ.weekday_site_demand, R.WEEKDAY_SITE_DEMAND_SQL),
    "energy_stats": (RJ.energy_stats, R.ENERGY_STATS_SQL),
    "utilization_grid": (RJ.utilization_grid, R.UTILIZATION_GRID_SQL),
    "daily_revenue": (RJ.daily_revenue, R.DAILY_REVENUE_SQL),
    "idle_energy_correlation": (RJ.idle_energy_correlation, R.IDLE_ENERGY_CORRELATION_SQL),
    "session_summary": (RJ.session_summary, R.SESSION_SUMMARY_SQL),
    "duration_box_stats": (RJ.duration_box_stats, R.DURATION_BOX_STATS_SQL),
    "energy_histogram": (RJ.energy_histogram, R.ENERGY_HISTOGRAM_SQL),
    "revenue_histogram": (RJ.revenue_histogram, R.REVENUE_HISTOGRAM_SQL),
    "energy_density": (RJ.energy_density, R.ENERGY_DENSITY_SQL),
    "utilization_density": (RJ.utilization_density, R.UTILIZATION_DENSITY_SQL),
    "duration_density": (RJ.duration_density, R.DURATION_DENSITY_SQL),
    "policy_pricing": (MJ.policy_pricing, M.POLICY_PRICING_REPORT_SQL),
    "policy_kpis": (MJ.policy_kpis, M.POLICY_KPIS_REPORT_SQL),
    "site_policy_kpis": (MJ.site_policy_kpis, M.SITE_POLICY_KPIS_SQL),
    "recommend_bonuses": (MJ.recommend_bonuses, M.RECOMMEND_BONUSES_SQL),
    "update_elasticity": (MJ.update_elasticity, M.UPDATE_ELASTICITY_SQL),
    "monitoring_summary": (MJ.monitoring_summary, M.MONITORING_SUMMARY_SQL),
    "kpi_trend": (MJ.kpi_trend, M.KPI_TREND_SQL),
    "policy_wait_check": (MJ.policy_wait_check, M.POLICY_WAIT_CHECK_SQL),
    "panel_ingest": (PJ.panel, PN.PANEL_INGEST_SQL),
    "panel_time_axis": (PJ.panel_time_axis, PN.PANEL_TIME_AXIS_SQL),
    "fill_panel_gaps": (PJ.fill_panel_gaps, PN.FILL_PANEL_GAPS_SQL),
    "occupancy_rate": (PJ.occupancy_rate, PN.OCCUPANCY_RATE_SQL),
    "panel_missing_counts": (PJ.panel_missing_counts, PN.PANEL_MISSING_COUNTS_SQL),
    "enrich_zones": (PJ.enrich_zones, Z.ENRICH_ZONES_SQL),
    "clean_charger_sites": (PJ.clean_charger_sites, Z.CLEAN_CHARGER_SITES_SQL),
    "network_inventory": (PJ.network_inventory, Z.NETWORK_INVENTORY_SQL),
    "zone_graph_shape": (PJ.zone_graph_shape, Z.ZONE_GRAPH_SHAPE_SQL),
    "top_zones": (PJ.top_zones, PR.TOP_ZONES_SQL),
    "top_zone_hourly_occupancy": (PJ.top_zone_hourly_occupancy, PR.TOP_ZONE_HOURLY_OCCUPANCY_SQL),
    "zone_price_occupancy": (PJ.zone_price_occupancy, PR.ZONE_PRICE_OCCUPANCY_SQL),
    "price_occupancy_fit": (PJ.price_occupancy_fit, PR.PRICE_OCCUPANCY_FIT_SQL),
    "network_occupancy": (PJ.network_occupancy, PR.NETWORK_OCCUPANCY_SQL),
    "weekly_profile": (PJ.weekly_profile, PR.WEEKLY_PROFILE_SQL),
    "weekend_occupancy": (PJ.weekend_occupancy, PR.WEEKEND_OCCUPANCY_SQL),
    "zone_peak_contrast": (PJ.zone_peak_contrast, PR.ZONE_PEAK_CONTRAST_SQL),
    "panel_summary": (PJ.panel_summary, PR.PANEL_SUMMARY_SQL),
    "rolling_volatility": (PJ.rolling_volatility, PR.ROLLING_VOLATILITY_SQL),
    "price_histogram": (PJ.price_histogram, PR.PRICE_HISTOGRAM_SQL),
    "rate_density": (PJ.rate_density, PR.RATE_DENSITY_SQL),
    "hourly_comparison": (PJ.hourly_comparison, PR.HOURLY_COMPARISON_SQL),
    "weekday_comparison": (PJ.weekday_comparison, PR.WEEKDAY_COMPARISON_SQL),
    "previous_session_energy": (FJ.previous_session_energy, FT.PREVIOUS_SESSION_ENERGY_SQL),
    "session_features": (FJ.session_features, FT.SESSION_FEATURES_SQL),
    "zone_features": (FJ.zone_features, FT.ZONE_FEATURES_SQL),
    "next_step_features": (lambda s, d: FT.next_step_features(PJ.panel(s, d), PJ.panel_time_axis(s, d)), FT.NEXT_STEP_FEATURES_SQL),
    "station_load": (RJ.station_load, ST.STATION_LOAD_SQL),
    "site_daily_report": (RJ.site_daily_report, SR.SITE_DAILY_REPORT_SQL),
    "driver_requests": (RJ.driver_requests, SR.DRIVER_REQUESTS_SQL),
    "tariff_backtest": (tariff_jobs.tariff_backtest, BT.TARIFF_BACKTEST_SQL),
    "site_policy_review": (MJ.site_policy_review, M.SITE_POLICY_REVIEW_SQL),
    "smart_charging_plan": (tariff_jobs.smart_charging_plan, CP.SMART_CHARGING_SQL),
    "price_response": (PJ.price_response, PP.PRICE_RESPONSE_SQL),
    "zone_relief": (PJ.zone_relief, ZN.ZONE_RELIEF_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, name, folder):
    fn, sql = CASES[name]
    d = data_dir(folder)
    # Rounded totals can sit on a half-cent tie that summation order decides.
    abs_tol = 0.011 if name in ROUNDED_TOTALS else 1e-9
    assert_same(fn(spark, d), sql, d, abs_tol=abs_tol)
