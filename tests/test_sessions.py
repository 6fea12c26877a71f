"""Cleaning of dirty session versions, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kilowatt.operators import sessions as S
from kilowatt.sources.tables import CHARGE_SESSIONS

WALL = dt.datetime(2024, 1, 10, 0, 0, 0)


def raw_row(sid, station, connect, disconnect, done, kwh, site="North", modified=WALL):
    return (sid, station, "A-1", site, "01", "1", connect, disconnect, done, kwh, 7, "UTC", None, modified)


@pytest.fixture()
def dirty(spark):
    # Made-up session versions covering every cleaning rule.
    rows = [
        raw_row("s1", "a", "2024-01-01 08:00:00", "2024-01-01 12:00:00", "2024-01-01 11:00:00", 10.0, site=" North\t"),
        raw_row("s2", "a", "2024-01-01 08:30:00", "2024-01-01 10:30:00", None, None, site=None),
        raw_row("s3", "a", "2024-01-01 08:45:00", "2024-01-01 08:45:00", None, 1.0),
        raw_row("s4", "b", "2024-01-01 11:00:00", "2024-01-01 12:00:00", "2024-01-01 13:00:00", 4.0, site="NORTH "),
        raw_row("s5", "b", "2024-01-01 21:00:00", "2024-01-01 23:00:00", "2024-01-01 20:00:00", float("nan")),
        raw_row("s6", "c", "2024-01-01 00:00:00", "2024-01-03 00:00:00", None, 5.0),
        raw_row("s7", "c", "junk", "2024-01-01 09:00:00", None, 5.0),
        raw_row("s8", "d", "Sat, 06 Jan 2024 17:00:00 GMT", "2024-01-06T11:00:00-08:00", "2024-01-06 17:30:00", 6.0, site="Marché"),
    ]
    return spark.createDataFrame(rows, CHARGE_SESSIONS)


def by_id(df):
    return {r["session_id"]: r for r in df.collect()}


def test_clean_sessions_measures(dirty):
    clean = by_id(S.clean_sessions(dirty))
    assert sorted(clean) == ["s1", "s2", "s4", "s5", "s8"]
    expect = {
        "s1": (4, 3, 1, 0.75, 150.0),
        "s2": (2, 2, 0, 1.0, 0.0),
        "s4": (1, 2, 0, 1.0, 60.0),
        "s5": (2, -1, 3, 0.0, 0.0),
        "s8": (2, 0.5, 1.5, 0.25, 90.0),
    }
    for sid, (sh, ch, ih, u, rev) in expect.items():
        r = clean[sid]
        assert r["session_hours"] == pytest.approx(sh)
        assert r["charging_hours"] == pytest.approx(ch)
        assert r["idle_hours"] == pytest.approx(ih)
        assert r["utilization"] == pytest.approx(u)
        assert r["revenue"] == pytest.approx(rev)
    assert clean["s1"]["site_label"] == "north"
    assert clean["s4"]["site_label"] == "north"
    assert clean["s2"]["site_label"] == "unknown"
    assert clean["s8"]["site_label"] == "marché"


def test_calendar_and_queue(dirty):
    clean = S.clean_sessions(dirty)
    cal = by_id(S.session_calendar(clean))
    assert [cal[s]["period"] for s in ["s1", "s2", "s4", "s5", "s8"]] == ["peak", "peak", "shoulder", "off-peak", "peak"]
    assert cal["s8"]["day_of_week"] == 5 and cal["s8"]["is_weekend"] == 1 and cal["s8"]["day_name"] == "Saturday"
    assert cal["s1"]["day_of_week"] == 0 and cal["s1"]["week"] == 1
    q = by_id(S.queue_length_proxy(clean))
    assert {s: q[s]["queue_length_proxy"] for s in q} == {"s1": 2, "s2": 2, "s4": 1, "s5": 1, "s8": 1}
    assert q["s1"]["station_hour_key"] == "a_2024-01-01_08"


def test_audit_and_quarantine(dirty):
    audit = S.cleaning_audit(dirty).first()
    assert (audit["rows_read"], audit["sessions"], audit["dropped_missing_time"], audit["dropped_duration"], audit["kept"]) == (8, 8, 1, 2, 5)
    q = by_id(S.quarantined_sessions(dirty))
    assert {s: q[s]["reason"] for s in q} == {"s3": "bad_duration", "s6": "bad_duration", "s7": "missing_time"}
    assert q["s7"]["session_hours"] is None and q["s6"]["session_hours"] == pytest.approx(48.0)


def test_only_rejected_sessions_carry_their_time_text(spark, dirty):
    # Made-up later versions: one spoils an accepted session, one mends a rejected one, one has no times at all.
    later = [
        raw_row("s1", "a", "N/A", "2024-01-01 12:00:00", None, 10.0, modified=WALL + dt.timedelta(1)),
        raw_row("s7", "c", "2024-01-01 08:00:00", "2024-01-01 09:00:00", None, 5.0, modified=WALL + dt.timedelta(1)),
        raw_row("s9", "c", None, None, None, None),
    ]
    raw = dirty.unionByName(spark.createDataFrame(later, CHARGE_SESSIONS))
    text = ("connection_time", "disconnect_time")
    whole, lean = by_id(S.assessed_sessions(raw)), by_id(S.assessed_sessions(raw, accepted_text=False))
    assert {s for s, r in whole.items() if r["status"] != "ok"} == {"s1", "s3", "s6", "s9"}
    for sid, r in whole.items():
        expect = r.asDict() | (dict.fromkeys(text) if r["status"] == "ok" else {})
        assert {k: str(v) for k, v in lean[sid].asDict().items()} == {k: str(v) for k, v in expect.items()}
    assert lean["s1"]["connection_time"] == "N/A"


def test_results_do_not_depend_on_session_time_zone(spark, dirty):
    before = sorted(map(tuple, S.clean_sessions(dirty).select("session_id", F.unix_micros("connect_ts")).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(map(tuple, S.clean_sessions(dirty).select("session_id", F.unix_micros("connect_ts")).collect()))
        hours = {r[0]: r[1] for r in S.session_calendar(S.clean_sessions(dirty)).select("session_id", "hour").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert hours["s1"] == 8


def test_newest_version_wins_and_invalid_newest_removes(spark):
    # Made-up versions of two sessions: a correction and a later broken version.
    rows = [
        raw_row("v1", "a", "2024-01-01 08:00:00", "2024-01-01 09:00:00", None, 1.0, modified=dt.datetime(2024, 1, 1, 10)),
        raw_row("v1", "a", "2024-01-01 08:00:00", "2024-01-01 09:00:00", None, 2.0, modified=dt.datetime(2024, 1, 2, 10)),
        raw_row("v1", "a", "2024-01-01 08:00:00", "2024-01-01 09:00:00", None, 2.0, modified=dt.datetime(2024, 1, 2, 10)),
        raw_row("v2", "a", "2024-01-01 08:00:00", "2024-01-01 09:00:00", None, 3.0, modified=dt.datetime(2024, 1, 1, 10)),
        raw_row("v2", "a", "N/A", "2024-01-01 09:00:00", None, 3.0, modified=dt.datetime(2024, 1, 3, 10)),
    ]
    raw = spark.createDataFrame(rows, CHARGE_SESSIONS)
    clean = by_id(S.clean_sessions(raw))
    assert list(clean) == ["v1"] and clean["v1"]["kwh"] == 2.0
    assert S.parse_session_times(raw).count() == 4


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Wed, 04 Jun 2025 15:02:11 GMT", dt.datetime(2025, 6, 4, 15, 2, 11)),
        ("Mon, 04 Jun 2025 15:02:11 GMT", dt.datetime(2025, 6, 4, 15, 2, 11)),
        ("2025-06-04T08:02:11-07:00", dt.datetime(2025, 6, 4, 15, 2, 11)),
        ("2025-06-04T17:02:11+02:00", dt.datetime(2025, 6, 4, 15, 2, 11)),
        ("2025-06-04 15:02:11", dt.datetime(2025, 6, 4, 15, 2, 11)),
        ("2025-13-45 25:61:00", None),
        ("Sat, 30 Feb 2025 10:00:00 GMT", None),
        ("0000-00-00 00:00:00", None),
        ("N/A", None),
        ("", None),
        (" 2025-06-04 15:02:11", None),
        (None, None),
    ],
)
def test_time_formats(spark, text, expected):
    from kilowatt.functions.timeparse import parse_export_time

    got = spark.createDataFrame([(text,)], "s string").select(parse_export_time("s").alias("t")).first()["t"]
    assert got == expected
