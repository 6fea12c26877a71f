"""Peak events, demand drift, live prices and published files, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from kilowatt.operators import drift
from kilowatt.operators.peak_events import peak_events
from kilowatt.operators.pricing import zone_tariff
from kilowatt.plans import panel_jobs
from kilowatt.sources.csv_inputs import MatrixLengthError
from kilowatt.streaming.panel import stream_readings

LINKS = "src_zone long, dst_zone long, adjacent int, distance_km double"
READINGS = "zone_id long, step int, occupancy double, price double, duration double, volume double"


def test_peaks_spread_over_adjacent_zones_and_hours(spark):
    draw = random.Random(5)
    rates = {z: [draw.choice([0.1, 0.1, 0.9]) for _ in range(60)] for z in range(1, 7)}
    rates[7] = [0.0] * 60  # never busy
    rates[8] = [None] * 30 + [0.5] * 30  # always at its mean
    start = dt.datetime(2025, 6, 2)
    panel = spark.createDataFrame([(z, k, start + dt.timedelta(hours=k), x) for z, r in rates.items() for k, x in enumerate(r)], "zone_id long, step int, ts timestamp_ntz, occupancy_rate double")
    links = [(1, 1, 1), (2, 1, 1), (2, 3, 1), (3, 2, 1), (2, 3, 1), (4, 5, 0), (5, 6, 1), (9, 1, 1)]
    found = peak_events(panel, spark.createDataFrame([(*x, 1.0) for x in links], LINKS)).collect()

    busy = set()
    for z, r in rates.items():
        known = [x for x in r if x is not None]
        busy |= {(k, z) for k, x in enumerate(r) if x and x >= 1.5 * sum(known) / len(known)}
    near = {frozenset((a, b)) for a, b, joined in links if joined}
    expected, left = [], set(busy)
    while left:
        event = todo = {min(left)}
        while todo:
            todo = {(k, z) for k, z in left - event if any((z == y and abs(k - j) == 1) or (k == j and frozenset((z, y)) in near) for j, y in todo)}
            event = event | todo
        left -= event
        steps = [k for k, _ in event]
        expected.append((*min(event), max(steps), len(event), len({z for _, z in event}), max(steps.count(k) for k in steps)))
    assert sorted((x.first_step, x.first_zone, x.last_step, x.cells, x.zones, x.widest) for x in found) == sorted(expected)
    assert all(x.first_ts == start + dt.timedelta(hours=x.first_step) for x in found)
    assert peak_events(panel.limit(0), spark.createDataFrame([], LINKS)).count() == 0


def sessions(spark, values):
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows = [(f"{k:04d}", start + dt.timedelta(hours=2 * k), *[float(x)] * 3) for k, x in enumerate(values)]
    return spark.createDataFrame(rows, "session_id string, connect_ts timestamp, kwh double, session_hours double, utilization double")


def test_drift_shows_in_the_week_whose_values_moved(spark):
    draw = random.Random(1)
    usual = [draw.randrange(100) for _ in range(840)]
    # 84 sessions a week: the last two weeks are later rows, and the very last one is all new values
    found = {(x.window_start.date(), x.measure): x for x in drift.demand_drift(sessions(spark, usual[:756] + [500] * 84)).collect()}
    weeks = sorted({w for w, _ in found})
    assert len(found) == 3 * len(weeks) and {m for _, m in found} == set(drift.MEASURES)
    last = found[weeks[-1], "kwh"]
    assert (last.sessions, last.ks, last.drifted) == (84, 1.0, True)
    assert last.psi > 5
    assert not found[weeks[0], "kwh"].drifted


def test_drift_needs_rows_on_both_sides(spark):
    assert drift.demand_drift(sessions(spark, [])).count() == 0
    assert drift.demand_drift(sessions(spark, [1])).count() == 0
    alone = drift.demand_drift(sessions(spark, [1, 2])).collect()  # one row, and none to compare it with
    assert [(x.sessions, x.ks, x.psi, x.drifted) for x in alone] == [(1, None, None, None)] * 3


def test_live_prices_do_not_depend_on_the_order_of_arrival(spark, tmp_dir):
    rows = [(1, 0, None), (1, 1, 9.0), (1, 1, 9.0), (1, 2, None), (1, 3, 5.0), (1, 5, 0.0), (2, 0, 4.0), (3, 0, 1.0), (4, 7, 50.0)]
    zones = spark.createDataFrame([(1, 10), (2, 0), (4, 10)], "zone_id long, charger_count long")
    source, root = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "stream")
    for part in (rows[5:], rows[2:5], rows[:3]):  # the latest steps first, with a stop after each
        spark.createDataFrame([(*x, None, None, None) for x in part], READINGS).coalesce(1).write.mode("append").parquet(source)
        table = stream_readings(spark, source, root)
    found = zone_tariff(spark.read.parquet(table), zones).orderBy("zone_id", "step").collect()
    assert [(x.zone_id, x.step, x.known_rate, x.changed) for x in found] == [(1, 0, None, False), (1, 1, 0.9, True), (1, 2, 0.9, False), (1, 3, 0.5, True), (1, 5, 0.0, True), (4, 7, 1.0, True)]
    assert [x.new_price for x in found] == pytest.approx([15, 23.25, 23.25, 15, 9, 27])


def test_published_files_must_fit_the_time_axis(spark, tmp_dir):
    zones = spark.createDataFrame([(7, 10), (8, 4)], "zone_id long, charger_count long")

    def publish(name: str, lines: int, header="row,8,7"):
        folder = os.path.join(tmp_dir, name)
        os.makedirs(folder)
        # the clock shows 2 o'clock twice
        files = {"time": ["year,month,day,hour,minute,second", "2025,10,26,1,0,0", "2025,10,26,2,0,0", "2025,10,26,2,0,0", "2025,10,26,3,0,0"]}
        for measure in ("occupancy", "price", "duration", "volume"):
            files[measure] = [header, *[f"{k},{k},{'' if k == 2 else 2 * k}" for k in range(1, 1 + (lines if measure == "price" else 4))]]
        for file, text in files.items():
            with open(os.path.join(folder, f"{file}.csv"), "w") as out:
                out.write("\n".join(text) + "\n")
        return folder

    found = panel_jobs.matrix_ingest(spark, publish("whole", 4), zones).orderBy("zone_id", "step").collect()
    assert [(x.zone_id, x.step, x.ts.hour, x.occupancy, x.occupancy_rate) for x in found[:4]] == [(7, 0, 1, 2.0, 0.2), (7, 1, 2, 2.0, 0.2), (7, 2, 2, 6.0, 0.6), (7, 3, 3, 8.0, 0.8)]
    assert [x.price for x in found[4:]] == [1, 2, 3, 4]
    for lines in (3, 5):
        with pytest.raises(MatrixLengthError):
            panel_jobs.matrix_ingest(spark, publish(f"{lines} lines", lines), zones)
