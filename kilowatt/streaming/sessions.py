"""Keeping the clean sessions table current as raw versions arrive.

Batch loads and Structured Streaming both append assessed versions to a Parquet
table; rejected ones stay in it, so that they can replace older ones.  Reading takes
the version with the latest ``modified_at`` of each ``session_id`` and keeps those
whose status is ``ok``.  As that is the maximum stamp per key, repeated batches and
any order of arrival lead to the table that cleaning the whole export at once gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatt.config import DEFAULT_CLEANING, CleaningParams
from kilowatt.operators import sessions as S
from kilowatt.sources.tables import CHARGE_SESSIONS
from kilowatt.streaming.files import FILES_PER_BATCH, record


def states(raw: DataFrame, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """Every raw version, assessed by itself."""
    return S.version_states(S.assess(S.session_versions(raw), params), params)


def upsert(table: str, raw_batch: DataFrame) -> None:
    """Merge a batch of raw versions into the table, of which it writes only the batch's newest version of each session."""
    S.newest_state(states(raw_batch)).write.mode("append").parquet(table)


def clean_table(spark: SparkSession, table: str) -> DataFrame:
    return S.clean_from_states(S.newest_state(spark.read.parquet(table)))


def stream_sessions(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> str:
    """Stream raw session versions from ``source`` (a folder or a pattern) until caught up; return the table's path.

    A later call with the same ``root`` goes on where this one stopped.
    """
    reader = spark.readStream.schema(CHARGE_SESSIONS).option("maxFilesPerTrigger", max_files_per_trigger)
    return record(states(reader.parquet(source)), root)
