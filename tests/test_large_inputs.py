"""Inputs as large tables are stored and as other time zones and numberings give them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from kilowatt.operators import monitoring, sessions
from kilowatt.plans import ingest_jobs, panel_jobs, session_jobs
from kilowatt.sources.csv_inputs import read_zone_matrices


def test_streams_read_tables_stored_as_folders_and_resume(spark, tmp_dir):
    for name in ("charge_sessions", "zone_readings", "grid_zones", "time_steps"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    for _ in range(2):
        assert ingest_jobs.session_stream_ingest(spark, tmp_dir).count() == session_jobs.session_ingest(spark, tmp_dir).count() > 0
    assert ingest_jobs.panel_stream_ingest(spark, tmp_dir).count() == panel_jobs.panel_ingest(spark, tmp_dir).count() > 0


def test_a_second_run_leaves_the_first_result_readable(spark):
    first = session_jobs.session_ingest(spark, data_dir("sf0.001"))
    assert session_jobs.session_ingest(spark, data_dir("sf0.001")).count() == first.count() > 0


def test_any_number_of_policies_is_priced(spark):
    cells = spark.createDataFrame([(1, 0.5, 2.0), (2, 0.9, 3.0)], "hour int, util double, kwh double")
    policies = spark.range(10_001).select(F.col("id").cast("int").alias("policy_id"), F.lit(0.3).alias("elasticity"), F.lit(0.0).alias("surge_bonus"), F.lit(0.0).alias("discount_bonus"))
    priced = monitoring.with_policies(cells, policies)
    assert priced.count() == priced.select("hour", "policy_id").distinct().count() == 20_002


def test_versions_of_the_repeated_autumn_hour_stay_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    stamps = spark.sql("SELECT timestamp_ntz'2025-11-02 08:30:00' AS at UNION ALL SELECT timestamp_ntz'2025-11-02 09:30:00'")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        found = [x[0] for x in stamps.select(F.unix_seconds(sessions.utc_wall_to_instant(F.col("at")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(found) == [1762072200, 1762075800]


def test_matrices_align_by_position(spark, tmp_dir):
    for measure in ("occupancy", "price", "duration", "volume"):
        with open(os.path.join(tmp_dir, f"{measure}.csv"), "w") as out:
            out.write("timestamp,7\n1,10\n2,20\n3,30\n")
    rows = read_zone_matrices(spark, tmp_dir).orderBy("step").collect()
    assert [(x.step, x.occupancy) for x in rows] == [(0, 10.0), (1, 20.0), (2, 30.0)]
