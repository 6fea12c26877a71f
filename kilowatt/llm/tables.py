"""Readers of the text tables: documents, web pages and their like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatt.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` under ``folder``; its columns are read by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


#: Spark hands texts to Python workers so many rows at a time. Its usual 10,000 rows of long texts can take more memory than an executor has to spare.
TEXTS_PER_BATCH = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows; lowers the session's number of rows in an Arrow batch where it is above TEXTS_PER_BATCH."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= TEXTS_PER_BATCH:
        conf.set(BATCH_SETTING, str(TEXTS_PER_BATCH))
    return docs
