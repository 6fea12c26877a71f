"""Awkward cases of the station, site, backtest and neighbour reports, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kilowatt.functions.expressions import number_or_null
from kilowatt.operators import monitoring as M
from kilowatt.operators.backtest import tariff_backtest
from kilowatt.operators.site_reports import driver_requests, site_daily_report
from kilowatt.operators.stations import station_load
from kilowatt.operators.zone_neighbours import zone_relief

CLEAN = "session_id string, station_id string, site_label string, user_id long, connect_ts timestamp, disconnect_ts timestamp, kwh double, session_hours double, idle_hours double, utilization double, revenue double, site_id string, cluster_id string, timezone string"


def session(k: int, start: dt.datetime, hours: float, station="s", site="a", kwh=10.0, used=0.5, user=1, zone="UTC", number="1"):
    return (str(k), station, site, user, start, start + dt.timedelta(hours=hours), kwh, float(hours), 0.5, used, 15 * kwh, number, " 007 ", zone)


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_station_time_matches_a_minute_by_minute_count(spark):
    draw, noon = random.Random(2), utc(2025, 3, 3, 12)
    # touching, equal and nested ones, one over two midnights, and many at random
    spans = [(0, 60), (60, 30), (60, 30), (200, 100), (220, 10), (1000, 2800)]
    spans += [(draw.randrange(6000), draw.randrange(1, 2000)) for _ in range(60)]
    rows = [session(k, noon + dt.timedelta(minutes=a), n / 60, "busy" if k > 5 else "calm", number="0011" if k % 2 else "n/a") for k, (a, n) in enumerate(spans)]
    found = {r["station_id"]: r for r in station_load(spark.createDataFrame(rows, CLEAN)).collect()}
    for name, part in (("calm", spans[:6]), ("busy", spans[6:])):
        count = [sum(a <= t < a + n for a, n in part) for t in range(9000)]
        assert found[name]["occupied_hours"] == pytest.approx(sum(x > 0 for x in count) / 60)
        assert found[name]["peak_sessions"] == max(count)
        assert found[name]["plugged_hours"] == pytest.approx(sum(n for _, n in part) / 60)
        assert (found[name]["site_no"], found[name]["cluster_no"], found[name]["load"]) == (11, 7, "normal")


def test_only_decimal_numbers_count_as_numbers(spark):
    texts = ["0011", " 3.5\t", "-2", ".5", "1e3", "n/a", "", "NaN", "1 2", "7\n", None, "infinity", "5d"]
    found = [r["n"] for r in spark.createDataFrame([(x,) for x in texts], "t string").select(number_or_null("t").alias("n")).collect()]
    assert found == [11, 3.5, -2, 0.5, None, None, None, None, None, 7, None, None, None]


def test_site_days_follow_the_local_clock_and_iso_years(spark):
    rows = [
        session(1, utc(2024, 12, 30, 7, 30), 1, zone="US/Pacific"),  # 29 December there
        session(2, utc(2024, 12, 30, 8, 30), 1, zone="America/Los_Angeles", user=None),
        session(3, utc(2024, 12, 30, 9, 30), 1, zone="US/Pacific", user=2),
        session(4, utc(2024, 12, 30, 8, 45), 1, zone="US/Pacific", user=2),
        session(5, utc(2025, 7, 1, 6, 30), 1, zone="US/Pacific"),  # daylight saving: 23:30 the day before
        session(6, utc(2025, 7, 1, 23, 30), 1, zone="Mars/Olympus"),
        session(7, utc(2027, 1, 3, 0, 0), 1, zone=None),
    ]
    for session_zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        found = site_daily_report(spark.createDataFrame(rows, CLEAN)).orderBy("local_date").collect()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert [(str(r["local_date"]), r["iso_year"], r["iso_week"], r["sessions"], r["drivers"], r["busiest_hour"]) for r in found] == [
            ("2024-12-29", 2024, 52, 1, 1, 23), ("2024-12-30", 2025, 1, 3, 1, 0), ("2025-06-30", 2025, 27, 1, 1, 23), ("2025-07-01", 2025, 27, 1, 1, 23), ("2027-01-03", 2026, 53, 1, 1, 0),
        ]


def test_only_the_latest_request_counts(spark):
    start = utc(2025, 3, 3, 12)
    wall = dt.datetime(2025, 3, 3, 13)
    entry = "array<struct<kwh_requested:double,requested_departure:timestamp_ntz,modified_at:timestamp_ntz>>"
    inputs = [
        [(99.0, None, wall), None, (12.0, wall, wall + dt.timedelta(1)), (50.0, None, None)],
        [(30.0, None, None), (11.0, None, None)],
        [(float("nan"), wall + dt.timedelta(hours=9), wall)],
        [None],
        None,
    ]
    rows = [(*session(k, start, 2), x) for k, x in enumerate(inputs)]
    found = driver_requests(spark.createDataFrame(rows, f"{CLEAN}, user_inputs {entry}")).first()
    assert tuple(found) == ("a", 5, 3, 23.0, 20.0, 2, 3.0, 1, 1.0)


def test_later_sessions_change_no_earlier_week(spark):
    draw, first = random.Random(4), utc(2025, 3, 3)
    rows = [session(k, first + dt.timedelta(days=draw.choice([0, 7, 21, 28]) + draw.randrange(2), hours=draw.randrange(3)), 1, used=0.75 + draw.random() / 4, kwh=draw.random() * 20) for k in range(300)]
    whole = {r["window_start"]: r for r in tariff_backtest(spark.createDataFrame(rows, CLEAN)).collect()}
    cut = first + dt.timedelta(days=21)
    early = {r["window_start"]: r for r in tariff_backtest(spark.createDataFrame([r for r in rows if r[4] < cut], CLEAN)).collect()}
    assert len(whole) == 4 and len(early) == 2
    for week, row in early.items():
        assert tuple(row)[1:] == pytest.approx(tuple(whole[week])[1:])
    assert early[min(early)]["revenue_gain_pct"] == 0
    assert any(r["revenue_gain_pct"] != 0 for r in whole.values())


def test_relief_goes_to_the_quietest_open_neighbour(spark):
    panel = spark.createDataFrame([(1, 0, 0.9), (2, 0, 0.5), (3, 0, 0.5), (4, 0, 0.1), (5, 0, None), (6, 0, 0.2), (7, 0, 0.5)], "zone_id long, step int, occupancy_rate double")
    zones = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 0), (5, 5), (6, 5), (7, 5)], "zone_id long, charger_count long")
    links = [(1, 2, 1, 3.0), (1, 3, 1, 2.0), (1, 7, 1, 2.0), (1, 4, 1, 1.0), (1, 5, 1, 1.0), (1, 6, 0, 1.0), (1, 1, 1, 0.0), (2, 3, 1, 1.0), (5, 2, 1, 1.0), (9, 2, 1, 1.0), (6, 99, 1, 1.0), (1, 2, 1, 3.0)]
    found = zone_relief(panel, spark.createDataFrame(links, "src_zone long, dst_zone long, adjacent int, distance_km double"), zones)
    assert {r["zone_id"]: tuple(r)[3:] for r in found.collect()} == {
        1: (3, 0.5, 3, 0.5), 2: (1, 0.5, None, None), 3: (0, None, None, None), 4: (0, None, None, None), 5: (1, 0.5, None, None), 6: (0, None, None, None), 7: (0, None, None, None),
    }


def test_one_policy_is_best_for_each_site_and_elasticity(spark):
    rows = [session(k, utc(2025, 3, 3, 8) + dt.timedelta(days=k % 20), 1, site=("a", "b")[k % 2], used=0.95 if k % 3 else 0.2) for k in range(80)]
    # the second policy earns what the first does, the third less, and the last assumes other drivers
    policies = spark.createDataFrame([(5, "x", 0.3, 0.1, 0.0), (2, "same", 0.3, 0.1, 1e-13), (3, "less", 0.3, 0.0, 0.0), (4, "other drivers", 0.9, 0.0, 0.0)], "policy_id int, label string, elasticity double, surge_bonus double, discount_bonus double")
    clean = spark.createDataFrame(rows, CLEAN)
    found = M.site_policy_review(clean, policies)
    assert {(r["site_label"], r["policy_id"]) for r in found.where("best").collect()} == {("a", 2), ("a", 4), ("b", 2), ("b", 4)}
    alone = M.site_policy_review(clean.where(F.col("site_label") == "a"), policies)
    assert sorted(map(tuple, alone.collect())) == sorted(tuple(r) for r in found.where("site_label = 'a'").collect())
