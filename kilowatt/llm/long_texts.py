"""Texts too long for one task step: cut into chunks that Spark deals out, and put together again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatt.llm.tables import in_small_batches

CHUNK_CHARS = 1 << 16


def by_chunks(
    docs: DataFrame, text: str, output: str, whole: Callable[[Column], Column], part: Callable[[Column, Column, Column], Column],
    joined: Callable[[Column], Column], chunk_chars: int = CHUNK_CHARS, overlap: int = 0,
) -> DataFrame:
    """Add column ``output``, worked out from each row's whole ``text``.

    Rows of up to ``chunk_chars`` characters get ``whole(text)``.  A longer
    text becomes chunks of that size, each with ``overlap`` more characters,
    which are dealt over the tasks and pass through ``part(chunk, number,
    is_last)``; ``joined`` makes the result from the ordered array of parts.
    Where that is null, the text is worked on in one go.  Long texts are keyed by
    their digest, so copies are worked on once.  A null text stays null for
    ``whole`` to define.  An older column of the same name is replaced.
    """
    docs = in_small_batches(docs.drop(output))
    is_long = F.coalesce(F.char_length(text) > chunk_chars, F.lit(False))
    short = docs.where(~is_long).withColumn(output, whole(F.col(text)))
    long = docs.where(is_long)
    digest = F.sha2(F.col(text), 256)
    count = F.ceil(F.char_length("_text") / F.lit(chunk_chars)).cast("int")
    chunks = (
        long.select(digest.alias("_key"), F.col(text).alias("_text"))
        .select("_key", "_text", count.alias("_count"), F.explode(F.sequence(F.lit(0), count - 1)).alias("_number"))
        .select("_key", "_number", (F.col("_number") == F.col("_count") - 1).alias("_last"), F.col("_text").substr(F.col("_number") * chunk_chars + 1, F.lit(chunk_chars + overlap)).alias("_chunk"))
        .dropDuplicates(["_key", "_number"])
    )
    parts = chunks.select("_key", "_number", part(F.col("_chunk"), F.col("_number"), F.col("_last")).alias("_part"))
    whole_again = F.transform(F.array_sort(F.collect_list(F.struct("_number", F.struct(F.col("_part").alias("value")).alias("part")))), lambda x: x["part"]["value"])
    results = parts.groupBy("_key").agg(whole_again.alias("_parts")).select("_key", joined(F.col("_parts")).alias("_joined"))
    rest = long.withColumn("_key", digest).join(results, "_key", "left")
    again = whole(F.when(F.col("_joined").isNull(), F.col(text)))
    return short.unionByName(rest.withColumn(output, F.coalesce("_joined", again)).select(*short.columns))
