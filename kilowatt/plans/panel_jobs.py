"""Panel, dimension and panel report jobs over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.operators import panel as PN
from kilowatt.operators import panel_reports as PR
from kilowatt.operators import session_reports as R
from kilowatt.operators import zone_neighbours as ZN
from kilowatt.operators import zones as Z
from kilowatt.operators.peak_events import peak_events as events
from kilowatt.operators.price_response import price_response as response
from kilowatt.plans.session_jobs import clean
from kilowatt.plans.storage import run_dir
from kilowatt.sources.csv_inputs import check_matrix_lines, read_time_axis, read_zone_matrices
from kilowatt.sources.sinks import write_table
from kilowatt.sources.tables import read_links, read_readings, read_stations, read_time_steps, read_zones


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of ``data_dir``, computed lazily (the time axis is checked now)."""
    return PN.build_panel(read_readings(spark, data_dir), read_time_steps(spark, data_dir), read_zones(spark, data_dir))


def steps(spark: SparkSession, data_dir: str) -> int:
    return PN.check_time_axis(read_time_steps(spark, data_dir))


def write_panel(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the panel partitioned by wall-clock date; overwriting makes reruns converge."""
    return _write_dated(panel(spark, data_dir), os.path.join(out_dir, "panel"))


def _write_dated(rows: DataFrame, path: str) -> str:
    dated = rows.withColumn("date", F.to_date("ts")).repartitionByRange("date", "zone_id", "step")
    write_table(dated, path, partition_by=["date"])
    return path


def panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_panel(spark, data_dir, run_dir(spark, "panel_ingest", data_dir))
    return spark.read.parquet(path).select(*PN.PANEL_COLUMNS)


def matrix_ingest(spark: SparkSession, folder: str, zones: DataFrame) -> DataFrame:
    """Write the panel from the files of ``folder`` as the network publishes them, and return it.

    ``time.csv`` is the time axis, and each measure has a file with one line for each of its
    lines and one column per zone.  The job fails if a file is longer or shorter.
    """
    axis = read_time_axis(spark, os.path.join(folder, "time.csv"))
    check_matrix_lines(spark, folder, axis.count())
    rows = PN.build_panel(read_zone_matrices(spark, folder), axis, zones)
    path = _write_dated(rows, os.path.join(run_dir(spark, "matrix_ingest", folder), "panel"))
    return spark.read.parquet(path).select(*PN.PANEL_COLUMNS)


def panel_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return PN.time_axis(read_time_steps(spark, data_dir))


def fill_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = PN.fill_gaps(PN.distinct_readings(read_readings(spark, data_dir)))
    return filled.select("zone_id", "step", *PN.MEASURES)


def occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return PN.occupancy_rate(read_readings(spark, data_dir), read_zones(spark, data_dir))


def panel_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PN.missing_counts(read_readings(spark, data_dir), read_time_steps(spark, data_dir))


def enrich_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.enrich_zones(read_zones(spark, data_dir))


def clean_charger_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.clean_charger_sites(read_stations(spark, data_dir))


def network_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.network_inventory(read_zones(spark, data_dir), read_stations(spark, data_dir))


def zone_graph_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_graph_shape(read_links(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.top_zones(panel(spark, data_dir), 20, "occupancy")


def top_zone_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.top_zone_hourly_occupancy(panel(spark, data_dir))


def zone_price_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.zone_price_occupancy(panel(spark, data_dir), read_zones(spark, data_dir))


def price_occupancy_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.price_occupancy_fit(zone_price_occupancy(spark, data_dir))


def network_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.network_occupancy(panel(spark, data_dir))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.weekly_profile(network_occupancy(spark, data_dir))


def weekend_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.weekend_occupancy(network_occupancy(spark, data_dir))


def zone_peak_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.zone_peak_contrast(panel(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.rolling_volatility(panel(spark, data_dir), steps(spark, data_dir))


def hourly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.hourly_comparison(R.hourly_demand(clean(spark, data_dir)), panel(spark, data_dir))


def weekday_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.weekday_comparison(R.weekday_demand(clean(spark, data_dir)), panel(spark, data_dir))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.panel_summary(panel(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.price_histogram(panel(spark, data_dir))


def rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.rate_density(panel(spark, data_dir))


def zone_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    return ZN.zone_relief(panel(spark, data_dir), read_links(spark, data_dir), read_zones(spark, data_dir))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return response(panel(spark, data_dir))


def peak_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(panel(spark, data_dir), read_links(spark, data_dir))
