"""Session cleaning jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame.  ``session_ingest`` also writes the clean sessions
(partitioned by connect date) and the quarantine table beside it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kilowatt.config import DEFAULT_CLEANING, CleaningParams
from kilowatt.functions.expressions import utc_date
from kilowatt.operators import sessions as S
from kilowatt.operators.restatement import revenue_restatement as restatement
from kilowatt.plans.storage import run_dir
from kilowatt.sources.sinks import write_table
from kilowatt.sources.tables import read_sessions


def clean(spark: SparkSession, data_dir: str, params: CleaningParams = DEFAULT_CLEANING, extra: Sequence[str] = ()) -> DataFrame:
    """The clean sessions of ``data_dir``, computed lazily, with ``extra`` columns of the raw export."""
    return S.clean_sessions(read_sessions(spark, data_dir), params, extra)


def ingest_sessions(spark: SparkSession, data_dir: str, out_dir: str, params: CleaningParams = DEFAULT_CLEANING) -> dict[str, str]:
    """Write ``clean_sessions`` (partitioned by connect date) and ``session_quarantine`` under ``out_dir``.

    Cleaning runs once: its result is persisted while both tables are written.
    """
    assessed = S.assessed_sessions(read_sessions(spark, data_dir), params, accepted_text=False).persist()
    try:
        clean_path = os.path.join(out_dir, "clean_sessions")
        quarantine_path = os.path.join(out_dir, "session_quarantine")
        clean_df = S.finish_clean(assessed, params).withColumn("connect_date", utc_date("connect_ts"))
        # Each date's rows go to one task, which keeps the file count near the number of
        # dates. Adaptive execution splits a busy date by its measured size, so the
        # sessions need no extra pass that samples their dates.
        clean_df = clean_df.hint("rebalance", "connect_date")
        write_table(clean_df, clean_path, partition_by=["connect_date"])
        write_table(S.finish_quarantine(assessed), quarantine_path)
    finally:
        assessed.unpersist()
    return {"clean_sessions": clean_path, "session_quarantine": quarantine_path}


def session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export, write the clean and quarantine tables, return the clean table."""
    paths = ingest_sessions(spark, data_dir, run_dir(spark, "session_ingest", data_dir))
    return spark.read.parquet(paths["clean_sessions"]).select(*S.CLEAN_COLUMNS)


def session_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rejected by cleaning, with the reason and the raw time text, written beside the clean sessions."""
    paths = ingest_sessions(spark, data_dir, run_dir(spark, "session_ingest", data_dir))
    return spark.read.parquet(paths["session_quarantine"]).select(*S.QUARANTINE_COLUMNS)


def parse_session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_session_times(read_sessions(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cleaning_audit(read_sessions(spark, data_dir))


def session_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_calendar(clean(spark, data_dir))


def queue_length_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.queue_length_proxy(clean(spark, data_dir))


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.distinct_sites(clean(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement(read_sessions(spark, data_dir))


__all__ = [
    "clean",
    "ingest_sessions",
    "session_ingest",
    "session_quarantine",
    "parse_session_times",
    "cleaning_audit",
    "session_calendar",
    "queue_length_proxy",
    "distinct_sites",
    "revenue_restatement",
]
