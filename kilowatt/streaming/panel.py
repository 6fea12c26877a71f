"""Keeping the zone panel current as readings arrive.

Arriving readings are appended to a Parquet table.  The panel - one reading for each
zone and step, dense grid, gap fill and occupancy rate - is built from that table, so
the final panel equals the batch panel whatever the arrival order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatt.operators import panel as PN
from kilowatt.sources.tables import ZONE_READINGS
from kilowatt.streaming.files import FILES_PER_BATCH, record


def stream_readings(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> str:
    """Stream readings from ``source`` (a folder or a pattern) until caught up; return the path of the readings table."""
    reader = spark.readStream.schema(ZONE_READINGS).option("maxFilesPerTrigger", max_files_per_trigger)
    return record(reader.parquet(source), root)


def panel_from_readings(spark: SparkSession, table: str, time_steps: DataFrame, zones: DataFrame) -> DataFrame:
    return PN.build_panel(spark.read.parquet(table), time_steps, zones).select(*PN.PANEL_COLUMNS)
