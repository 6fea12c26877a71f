"""Incremental ingest, the run manifest and the end-to-end analysis run."""

from __future__ import annotations

import datetime as dt
import os
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import FULL_FORECAST, ForecastPreset
from kilowatt.operators import monitoring as M
from kilowatt.operators import panel_reports as PR
from kilowatt.operators import pricing as P
from kilowatt.operators import session_reports as R
from kilowatt.operators import sessions as S
from kilowatt.operators import zones as Z
from kilowatt.plans import forecast_jobs as FJ
from kilowatt.plans import panel_jobs as PJ
from kilowatt.plans.session_jobs import ingest_sessions
from kilowatt.plans.storage import job_dir, new_run_dir
from kilowatt.sources.sinks import count_tables, write_json_file, write_table
from kilowatt.sources.tables import (
    read_links,
    read_policies,
    read_readings,
    read_sessions,
    read_stations,
    read_time_steps,
    read_zones,
    table_pattern,
)
from kilowatt.streaming import panel as SP
from kilowatt.streaming import sessions as SS
from kilowatt.streaming.files import stream_folder

DEFAULT_CUTOFF = "2025-08-01 00:00:00"


def split_export(raw: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Versions written before ``cutoff`` (UTC wall clock) and the rest."""
    edge = F.to_timestamp_ntz(F.lit(cutoff))
    return raw.filter(F.col("modified_at") < edge), raw.filter(F.col("modified_at") >= edge)


def session_upsert(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Load the versions before ``cutoff``, then merge the later ones as a batch."""
    raw = read_sessions(spark, data_dir)
    first, batch = split_export(raw, cutoff)
    table = os.path.join(new_run_dir(spark, "session_upsert"), "table")
    SS.upsert(table, first)
    SS.upsert(table, batch)
    return SS.clean_table(spark, table)


def session_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw export into the clean sessions table; return the table once caught up.

    A later call for the same folder goes on where the last one stopped, or starts anew
    if files that were read before have been replaced.
    """
    source = table_pattern(data_dir, "charge_sessions")
    root = stream_folder(spark, source, job_dir(spark, "session_stream_ingest", data_dir))
    return SS.clean_table(spark, SS.stream_sessions(spark, source, root))


def panel_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a table as ``session_stream_ingest`` does; return the panel built from it."""
    source = table_pattern(data_dir, "zone_readings")
    root = stream_folder(spark, source, job_dir(spark, "panel_stream_ingest", data_dir))
    return SP.panel_from_readings(spark, SP.stream_readings(spark, source, root), read_time_steps(spark, data_dir), read_zones(spark, data_dir))


def live_zone_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a table as ``session_stream_ingest`` does; return each zone's price after every reading so far.

    Prices follow from the recorded readings in step order, so late ones take their place
    and any order of arrival leads to the same prices.
    """
    source = table_pattern(data_dir, "zone_readings")
    root = stream_folder(spark, source, job_dir(spark, "live_zone_tariff", data_dir))
    return P.zone_tariff(spark.read.parquet(SP.stream_readings(spark, source, root)), read_zones(spark, data_dir))


MANIFEST_SCHEMA = "raw_sessions bigint, clean_sessions bigint, zones bigint, timestamps bigint, outputs bigint, run_started timestamp, run_seconds double"


def run_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None, started: dt.datetime | None = None) -> DataFrame:
    """Describe a run that began at ``started`` (default: now) in one JSON file, ``manifest.json``, beside its output tables.

    The record counts raw and clean sessions, zones, time steps and the tables that stand
    in ``out_dir`` by then.
    """
    started = started or dt.datetime.now(dt.timezone.utc)
    out = out_dir or job_dir(spark, "run_manifest", data_dir)
    raw = read_sessions(spark, data_dir)
    record = {
        "raw_sessions": raw.count(),
        "clean_sessions": S.clean_sessions(raw).count(),
        "zones": read_readings(spark, data_dir).select("zone_id").distinct().count(),
        "timestamps": read_time_steps(spark, data_dir).count(),
        "outputs": count_tables(spark, out),
        "run_started": started,
        "run_seconds": max(0.0, (dt.datetime.now(dt.timezone.utc) - started).total_seconds()),
    }
    write_json_file(spark, {**record, "run_started": started.isoformat()}, os.path.join(out, "manifest.json"))
    return spark.createDataFrame([tuple(record.values())], MANIFEST_SCHEMA)


def analytics_run(spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST) -> DataFrame:
    """Clean both sources, describe them, train forecasters, price, score policies; write everything.

    Returns one row per written table with its path and row count.
    """
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()
    out = new_run_dir(spark, "analytics_run")
    # Training is many short jobs that leave cores free, so the other tables are made meanwhile.
    background = ThreadPoolExecutor(max_workers=1)
    training = background.submit(FJ.demand_forecast_training, spark, data_dir, preset)
    background.shutdown(wait=False)
    paths = ingest_sessions(spark, data_dir, out)
    clean = spark.read.parquet(paths["clean_sessions"]).select(*S.CLEAN_COLUMNS)
    panel_path = PJ.write_panel(spark, data_dir, out)
    panel = spark.read.parquet(panel_path).select(*PJ.PN.PANEL_COLUMNS)
    zones, stations = read_zones(spark, data_dir), read_stations(spark, data_dir)
    policies = read_policies(spark, data_dir)
    n_steps = PJ.steps(spark, data_dir)

    tables: dict[str, DataFrame] = {}
    hourly = R.hourly_demand(clean)
    tables.update(
        {
            "session_summary": R.session_summary(clean),
            "period_summary": R.period_summary(clean),
            "hourly_demand": hourly,
            "peak_hour": R.peak_hour(hourly),
            "weekday_site_demand": R.weekday_site_demand(clean),
            "energy_stats": R.energy_stats(clean),
            "energy_histogram": R.energy_histogram(clean),
            "energy_density": R.energy_density(clean),
            "duration_box_stats": R.duration_box_stats(clean),
            "duration_density": R.duration_density(clean),
            "utilization_grid": R.utilization_grid(clean),
            "daily_revenue": R.daily_revenue(clean),
            "idle_energy_correlation": R.idle_energy_correlation(clean),
            "network_inventory": Z.network_inventory(zones, stations),
            "clean_charger_sites": Z.clean_charger_sites(stations),
            "zone_graph_shape": Z.zone_graph_shape(read_links(spark, data_dir)),
            "top_zone_hourly_occupancy": PR.top_zone_hourly_occupancy(panel),
            "zone_price_occupancy": PR.zone_price_occupancy(panel, zones),
            "panel_summary": PR.panel_summary(panel),
            "weekly_profile": PR.weekly_profile(PR.network_occupancy(panel)),
            "zone_peak_contrast": PR.zone_peak_contrast(panel),
            "rolling_volatility": PR.rolling_volatility(panel, n_steps),
            "hourly_comparison": PR.hourly_comparison(hourly, panel),
            "weekday_comparison": PR.weekday_comparison(R.weekday_demand(clean), panel),
        }
    )
    schedule_path = os.path.join(out, "tariff_schedule")
    write_table(P.tariff_schedule(clean), schedule_path)
    schedule = spark.read.parquet(schedule_path)
    tables.update(
        {
            "tariff_summary": P.tariff_summary(schedule),
            "hourly_tariff": P.hourly_tariff(schedule),
            "period_revenue_change": P.period_revenue_change(schedule),
            "utilization_shift": P.utilization_shift(schedule),
            "multiplier_grid": P.multiplier_grid(schedule),
            "offpeak_uplift": P.offpeak_uplift(schedule),
        }
    )
    kpi_path = os.path.join(out, "policy_kpis")
    write_table(M.policy_kpis(M.policy_pricing(clean, policies)), kpi_path)
    kpis = spark.read.parquet(kpi_path)
    tables.update({"monitoring_summary": M.monitoring_summary(kpis), "kpi_trend": M.kpi_trend(kpis)})

    written = [("clean_sessions", paths["clean_sessions"]), ("session_quarantine", paths["session_quarantine"]), ("panel", panel_path), ("tariff_schedule", schedule_path), ("policy_kpis", kpi_path)]
    for name, df in tables.items():
        path = os.path.join(out, name)
        write_table(df, path)
        written.append((name, path))
    metrics_path = os.path.join(out, "demand_forecast_metrics")
    write_table(training.result(), metrics_path)
    written.append(("demand_forecast_metrics", metrics_path))
    run_manifest(spark, data_dir, out, started)
    seconds = time.monotonic() - t0
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    listing = spark.createDataFrame(rows, "output string, path string, rows bigint")
    return listing.withColumn("run_started", F.lit(started)).withColumn("run_seconds", F.lit(seconds))
