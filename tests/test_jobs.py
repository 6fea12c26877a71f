"""Job-level behaviour: failing on a bad time axis, reruns leaving the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from kilowatt.config import QUICK_FORECAST, BoostingParams, ForestParams
from kilowatt.operators import panel as PN
from kilowatt.operators import sessions as S
from kilowatt.operators.restatement import revenue_restatement
from kilowatt.plans import ingest_jobs, panel_jobs, session_jobs, tariff_jobs
from kilowatt.sources.tables import read_readings, read_sessions, read_time_steps, read_zones


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_gapped_or_repeated_time_axis_fails(spark):
    d = data_dir("sf0.001")
    axis = read_time_steps(spark, d)
    readings, zones = read_readings(spark, d), read_zones(spark, d)
    with pytest.raises(PN.TimeAxisError):
        PN.build_panel(readings, axis.filter(F.col("step") != 5), zones)
    with pytest.raises(PN.TimeAxisError):
        PN.time_axis(axis.unionByName(axis.filter(F.col("step") == 3)))


def test_reruns_leave_the_same_tables(spark):
    d = data_dir("sf0.001")
    first = rows(session_jobs.session_ingest(spark, d))
    again = rows(session_jobs.session_ingest(spark, d))
    assert first == again and len(first) > 0
    assert rows(panel_jobs.panel_ingest(spark, d)) == rows(panel_jobs.panel_ingest(spark, d))
    assert rows(tariff_jobs.tariff_schedule(spark, d)) == rows(tariff_jobs.schedule(spark, d))


def test_null_and_repeated_versions_are_written_once(spark, tmp_dir):
    # Made-up export: every row of a real layout twice, then with null times, site, station, user and energy.
    raw = read_sessions(spark, data_dir("sf0.001"))
    empty = {c: F.lit(None).cast(raw.schema[c].dataType) for c in ("station_id", "site", "user_id", "kwh_delivered", "done_charging_time")}
    holes = raw.limit(40).withColumns(empty | {"session_id": F.concat(F.lit("hole-"), "session_id")})
    timeless = holes.withColumns({"session_id": F.concat(F.lit("no-"), "session_id"), "connection_time": F.lit(None).cast("string")})
    raw.unionByName(raw).unionByName(holes).unionByName(timeless).write.parquet(os.path.join(tmp_dir, "charge_sessions.parquet"))
    odd = read_sessions(spark, tmp_dir)
    clean, rejected = session_jobs.session_ingest(spark, tmp_dir), session_jobs.session_quarantine(spark, tmp_dir)
    assert rows(clean) == rows(S.clean_sessions(odd)) and rows(rejected) == rows(S.quarantined_sessions(odd))
    assert clean.count() + rejected.count() == odd.select("session_id").distinct().count()


def test_restated_months_follow_the_books_at_each_closing(spark):
    raw = read_sessions(spark, data_dir("odd")).cache()
    found = {(r["month"], r["closing"]): r for r in revenue_restatement(raw).collect()}
    last, closing, books, checked = raw.agg(F.max("modified_at")).first()[0].date(), dt.date(2025, 4, 1), {}, 0
    while True:
        before, books = books, {}
        for r in S.clean_sessions(raw.where(F.col("modified_at") < F.to_timestamp_ntz(F.lit(f"{closing} 00:00:00")))).collect():
            books.setdefault(r["connect_ts"].date().replace(day=1), {})[r["session_id"]] = r["kwh"]
        for month in [m for m, c in found if c == closing]:
            row, now = found[month, closing], books.get(month, {})
            was = {} if (month + dt.timedelta(32)).replace(day=1) == closing else before.get(month, {})
            changes = len(now.keys() - was), len(was.keys() - now), sum(now[k] != was[k] for k in now.keys() & was)
            assert (row["sessions"], row["added"], row["removed"], row["corrected"]) == (len(now), *changes)
            assert row["kwh"] == pytest.approx(sum(now.values()))
            checked += 1
        if closing > last:
            break
        closing = (closing + dt.timedelta(32)).replace(day=1)
    assert checked == len(found) > 30


def test_manifest_is_one_file_that_describes_the_run(spark, tmp_dir):
    d = data_dir("sf0.001")
    spark.range(3).write.parquet(os.path.join(tmp_dir, "a_table"))
    started = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=9)
    row = ingest_jobs.run_manifest(spark, d, tmp_dir, started).first()
    with open(os.path.join(tmp_dir, "manifest.json")) as file:
        written = json.load(file)
    raw = read_sessions(spark, d)
    counts = raw.count(), S.clean_sessions(raw).count(), read_readings(spark, d).select("zone_id").distinct().count(), 720, 1
    assert tuple(row)[:5] == tuple(written[x] for x in row.asDict())[:5] == counts
    assert written["run_seconds"] == row["run_seconds"] >= 9


def test_a_whole_run_writes_every_table_that_it_lists(spark):
    tiny = replace(QUICK_FORECAST, session_forest=ForestParams(2, 2, 5), session_boosting=BoostingParams(1, 2, 0.1, 0.8), zone_forest=ForestParams(2, 2, 5), zone_boosting=BoostingParams(1, 2, 0.1, 0.8))
    listed = ingest_jobs.analytics_run(spark, data_dir("sf0.001"), tiny).collect()
    assert {"clean_sessions", "panel", "tariff_schedule", "policy_kpis", "kpi_trend", "demand_forecast_metrics"} <= {r["output"] for r in listed}
    for r in listed:
        assert spark.read.parquet(r["path"]).count() == r["rows"]
    assert spark.read.json(os.path.join(os.path.dirname(listed[0]["path"]), "manifest.json")).first()["outputs"] == len(listed)
