"""Quality rules: repetition and length by words, fluency by how a public tokeniser takes a text.

A tokeniser trained on ordinary text needs few tokens for it.  Text in a strange
spelling, noise and boilerplate fall outside of what is usual in their language:
characters per token, share of tokens that stand for single bytes, and how evenly
tokens are used (their entropy over the most that the text's length allows).  The
usual range of each language comes from the quartiles of its documents of like
length, as short texts vary more.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.tables import in_small_batches, read_table
from kilowatt.llm.token_counts import SPACE, UNITS
from kilowatt.llm.words import CASE_CODES, SPACES, slices, text_bytes, window_hashes, word_hashes
from kilowatt.plans.storage import ensure_checkpoint_dir, join_small

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
LEAST_WORDS, MOST_REPEATED = 50, 50
MEASURES = ("chars_per_token", "byte_share", "evenness")
#: How far outside of the quartiles of texts of like length a measure may lie, in distances between them.
REACH = 3.5
#: The least that it may lie outside, as a share of the upper quartile and in itself. Tables and lists differ so much from plain text.
LEAST_SHARE = {"chars_per_token": 0.09, "byte_share": 0.0, "evenness": 0.15}
LEAST_REACH = {"chars_per_token": 0.0, "byte_share": 0.01, "evenness": 0.0}
#: A length class with fewer documents says too little. Its texts go by all of their language, with a wider reach: for
#: long texts, and what a text of one word may add to it. The latter shrinks with the square root of the words, as chance does.
LEAST_DOCUMENTS, WIDE_REACH, WIDE_REACH_OF_ONE = 30, 2.5, 45.0
ANY_LENGTH = 0
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FACTS = ", ".join([*(f"{x}:long" for x in COUNTS), *(f"{x}:double" for x in MEASURES)])
REMEMBERED, REMEMBERED_CHARS = 300_000, 48


class UnitTokens(dict):
    """Token ids by unit of text; byte tokens have ids under ``self.bytes_end``."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_end = 1 + max((i for i in range(self.library.get_piece_size()) if self.library.is_byte(i)), default=-1)

    def __missing__(self, unit: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = tuple(self.library.encode("\n" + unit)[2:])
        if len(unit) <= REMEMBERED_CHARS:
            self[unit] = ids
        return ids


@functools.lru_cache(2)
def load(path: str) -> UnitTokens:
    return UnitTokens(path)


def fluency(tokens: UnitTokens, text: str) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and evenness (0 to 1) of a text with at least one character."""
    units = UNITS.findall(SPACE + text.replace(" ", SPACE))
    ids = np.fromiter(itertools.chain.from_iterable(map(tokens.__getitem__, units)), np.int32)
    n = len(ids)
    counts = np.bincount(ids)
    counts = counts[counts > 0]
    entropy = np.log(n) - (counts * np.log(counts)).sum() / n
    return len(text) / n, np.count_nonzero(ids < tokens.bytes_end) / n, float(entropy / np.log(n)) if n > 1 else 1.0


def word_facts(texts: pa.Array) -> list[np.ndarray]:
    """COUNTS of each text of a batch."""
    data, starts = text_bytes(texts)
    hashes, splits = word_hashes(data, starts, CASE_CODES)
    letters = np.concatenate([[0], np.cumsum(~SPACES[data] & ((data & 0xC0) != 0x80), dtype=np.int64)])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    symbols = np.concatenate([[0], np.cumsum(symbol[data], dtype=np.int64)])
    windows, runs = window_hashes(hashes, splits, WINDOW_WORDS)
    repeated = []
    for a, b, n in zip(runs, runs[1:], np.diff(splits), strict=False):
        again = 0
        if b - a > 1:
            _, which, counts = np.unique(windows[a:b], return_inverse=True, return_counts=True)
            if len(counts) < b - a:
                covered = np.zeros(n + 1, np.int32)
                at = np.flatnonzero(counts[which] > 1)
                covered[at] += 1
                covered[at + WINDOW_WORDS] -= 1
                again = np.count_nonzero(np.cumsum(covered[:-1]))
        repeated.append(again)
    lines = []
    for text in texts.to_pylist():
        full = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        lines.append(len(full) - len(set(full)))
    return [np.diff(splits), np.diff(letters[starts]), np.diff(symbols[starts]), np.array(lines), np.array(repeated)]


def measure(docs: DataFrame, model: str, text: str = "text", output: str = "facts") -> DataFrame:
    """Add COUNTS and MEASURES of every whole text as a struct.

    A null or empty text has zero counts and null measures.  Rows and other
    columns stay; a column named ``output`` is replaced.
    """

    def of(texts: pa.Array) -> pa.Array:
        tokens = load(model)
        fluent = [fluency(tokens, x) if x else (None, None, None) for x in texts.to_pylist()]
        parts = [word_facts(x) for x in slices(texts)] or [[[]] * len(COUNTS)]
        counts = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts, strict=True)]
        return pa.StructArray.from_arrays([*counts, *(pa.array(x, pa.float64()) for x in zip(*fluent, strict=True))] if fluent else [*counts, *(pa.array([], pa.float64()) for _ in MEASURES)], [*COUNTS, *MEASURES])

    return in_small_batches(docs).withColumn(output, F.arrow_udf(of, f"struct<{FACTS}>")(F.col(text)))


def length_class(words: Column) -> Column:
    """Number of a text's length class; each begins at the square root of two times the words of the last."""
    return F.floor(2 * F.log2(F.greatest(words, F.lit(1)))).cast("int")


def usual_bands(measured: DataFrame, language: str = "lang", facts: str = "facts") -> DataFrame:
    """Quartiles of each measure by language (null is one of its own) and length class, over all documents of at least LEAST_WORDS words.

    ``_usual`` maps length classes, and ANY_LENGTH, to the quartiles.
    """
    fact = F.col(facts)
    long_enough = measured.where(fact["n_words"] >= LEAST_WORDS)
    rows = long_enough.select(F.col(language).alias("_language"), *(fact[x].alias(x) for x in MEASURES), F.explode(F.array(length_class(fact["n_words"]), F.lit(ANY_LENGTH))).alias("_length"))
    quartiles = rows.groupBy("_language", "_length").agg(F.count("*").alias("_documents"), *(F.percentile_approx(x, [0.25, 0.75]).alias(x) for x in MEASURES))
    telling = quartiles.where((F.col("_length") == ANY_LENGTH) | (F.col("_documents") >= LEAST_DOCUMENTS))
    return telling.groupBy("_language").agg(F.map_from_entries(F.collect_list(F.struct("_length", F.struct(*MEASURES)))).alias("_usual"))


def judge(measured: DataFrame, bands: DataFrame, language: str = "lang", facts: str = "facts") -> DataFrame:
    """Add base_failed and kept to measured documents; a measure without a usual band rejects nothing."""
    fact = F.col(facts)
    base = (fact["n_words"] < LEAST_WORDS) | (100 * fact["n_repeat_words"] > MOST_REPEATED * fact["n_words"])
    alike, all_lengths = F.try_element_at("_usual", length_class(fact["n_words"])), F.try_element_at("_usual", F.lit(ANY_LENGTH))
    wide = WIDE_REACH + WIDE_REACH_OF_ONE / F.sqrt(F.greatest(fact["n_words"], F.lit(1)))

    def unusual(measure: str) -> Column:
        low, high = (F.coalesce(alike[measure], all_lengths[measure])[k] for k in (0, 1))
        reach = F.when(alike.isNull(), wide).otherwise(REACH)
        spread = F.greatest(reach * (high - low), LEAST_SHARE[measure] * high, F.lit(LEAST_REACH[measure]))
        return F.coalesce(~fact[measure].between(low - spread, high + spread), F.lit(False))

    strange = functools.reduce(lambda x, y: x | y, map(unusual, MEASURES))
    rows = join_small(measured, bands, F.col(language).eqNullSafe(F.col("_language")))
    return rows.select(*measured.columns, base.alias("base_failed"), (~base & ~strange).alias("kept"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def keep_good(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The documents that no rule rejects, with their own columns, whatever their names.

    A verdict depends on language and text alone.  So only the measures are kept until the
    usual bands are known, and then what tells rejected texts apart; the documents
    themselves are read again.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def text_key(seed: int) -> Column:
        return F.xxhash64(F.lit(seed), "text")

    measured = measure(docs.select("lang", "text"), model or default_model()).select("lang", text_key(1).alias("_key"), text_key(2).alias("_key_too"), "facts").checkpoint()
    rejected = judge(measured, usual_bands(measured).checkpoint()).where("not kept").select(F.col("lang").alias("_language"), "_key", "_key_too").distinct().checkpoint()
    same = (text_key(1) == F.col("_key")) & (text_key(2) == F.col("_key_too")) & F.col("lang").eqNullSafe(F.col("_language"))
    return join_small(docs, rejected, same, "left_anti")


def document_quality(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Counts, measures and verdict of every document."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = measure(docs, model or default_model()).drop("text").checkpoint()
    judged = judge(measured, usual_bands(measured).checkpoint())
    return judged.select("doc_id", *(F.col(f"facts.{x}") for x in COUNTS), "base_failed", "kept", *(F.col(f"facts.{x}") for x in MEASURES))
