"""Incremental ingest: upserts, replays and a stream stopped and restarted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from kilowatt.operators import panel as PN
from kilowatt.operators import sessions as S
from kilowatt.plans import ingest_jobs, panel_jobs, session_jobs
from kilowatt.plans.storage import job_dir
from kilowatt.sources.tables import read_readings, read_sessions, read_time_steps, read_zones
from kilowatt.streaming import panel as SP
from kilowatt.streaming import sessions as SS


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_by_stamp(raw, folder, pieces):
    """Write ``raw`` as ``pieces`` files ordered by modified_at, each a folder of its own."""
    ranked = raw.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("modified_at", "session_id")))
    paths = []
    for i in range(1, pieces + 1):
        p = os.path.join(folder, f"piece{i:02d}")
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_upsert_any_cutoff_and_replay(spark, tmp_dir):
    raw = read_sessions(spark, data_dir("odd"))
    expected = S.clean_sessions(raw)
    for cutoff in ["2025-05-01 00:00:00", "2025-09-15 00:00:00"]:
        table = os.path.join(tmp_dir, cutoff[:10])
        edge = F.to_timestamp_ntz(F.lit(cutoff))
        SS.upsert(table, raw.filter(F.col("modified_at") < edge))
        batch = raw.filter(F.col("modified_at") >= edge)
        SS.upsert(table, batch)
        assert same_rows(SS.clean_table(spark, table), expected)
        SS.upsert(table, batch)
        assert same_rows(SS.clean_table(spark, table), expected)


def test_session_stream_restart(spark, tmp_dir):
    raw = read_sessions(spark, data_dir("odd"))
    source = os.path.join(tmp_dir, "source")
    os.makedirs(source)
    pieces = split_by_stamp(raw, os.path.join(tmp_dir, "pieces"), 4)
    root = os.path.join(tmp_dir, "stream")
    for p in pieces[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    SS.stream_sessions(spark, source + "/*", root, max_files_per_trigger=1)
    for p in pieces[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    table = SS.stream_sessions(spark, source + "/*", root, max_files_per_trigger=1)
    assert same_rows(SS.clean_table(spark, table), S.clean_sessions(raw))


def test_panel_stream_matches_batch_panel(spark, tmp_dir):
    d = data_dir("odd")
    readings = read_readings(spark, d)
    source = os.path.join(tmp_dir, "readings")
    readings.repartition(3, "step").write.parquet(source)
    table = SP.stream_readings(spark, source, os.path.join(tmp_dir, "stream"), max_files_per_trigger=1)
    got = SP.panel_from_readings(spark, table, read_time_steps(spark, d), read_zones(spark, d))
    want = PN.build_panel(readings, read_time_steps(spark, d), read_zones(spark, d)).select(*PN.PANEL_COLUMNS)
    assert same_rows(got, want)


def test_small_batch_writes_only_its_own_rows(spark, tmp_dir):
    raw = read_sessions(spark, data_dir("sf0.001"))
    table = os.path.join(tmp_dir, "b")
    SS.upsert(table, raw)
    before = spark.read.parquet(table).count()
    SS.upsert(table, raw.filter(F.col("session_id") == raw.select(F.min("session_id")).first()[0]))
    assert spark.read.parquet(table).count() == before + 1
    assert same_rows(SS.clean_table(spark, table), S.clean_sessions(raw))


@pytest.mark.parametrize(("job", "batch", "name"), [(ingest_jobs.session_stream_ingest, session_jobs.clean, "charge_sessions"), (ingest_jobs.panel_stream_ingest, panel_jobs.panel, "zone_readings")])
def test_replaced_input_gives_new_rows_and_added_files_go_on(spark, tmp_dir, job, batch, name):
    for table in ("charge_sessions", "zone_readings", "time_steps", "grid_zones"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), os.path.join(tmp_dir, f"{table}.parquet"))
    path = os.path.join(tmp_dir, f"{name}.parquet")
    rows = spark.read.parquet(path).checkpoint()
    os.unlink(path)
    first, second, third = rows.randomSplit([1.0, 1.0, 1.0], 7)
    first.write.parquet(path)
    assert same_rows(job(spark, tmp_dir), batch(spark, tmp_dir))
    second.write.mode("append").parquet(path)
    assert same_rows(job(spark, tmp_dir), batch(spark, tmp_dir))
    folders = [x for x in os.listdir(job_dir(spark, job.__name__, tmp_dir)) if x.isdigit()]
    assert folders == ["000000"]
    # another file under a name that was read before
    part = next(x for x in os.listdir(path) if x.startswith("part-"))
    third.coalesce(1).write.parquet(os.path.join(tmp_dir, "new"))
    new = next(x for x in os.listdir(os.path.join(tmp_dir, "new")) if x.startswith("part-"))
    os.replace(os.path.join(tmp_dir, "new", new), os.path.join(path, part))
    os.unlink(os.path.join(path, f".{part}.crc"))
    assert same_rows(job(spark, tmp_dir), batch(spark, tmp_dir))
