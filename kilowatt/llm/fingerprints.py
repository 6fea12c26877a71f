"""MinHash fingerprints of documents and of the text that follows them.

A fingerprint holds, for each of a family of universal hash functions, the least
value over a text's 5-word shingles; the share of equal places in two
fingerprints estimates the likeness (Jaccard) of the texts.  All functions run
over a whole batch of shingles at once in NumPy.  To find near duplicates, the
places are grouped into bands, documents that agree on a band are joined in
Spark, and the shingle sets of each such pair are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.tables import in_small_batches, read_table
from kilowatt.llm.words import shingles, slices

PLACES, BAND = 64, 4
SIMILAR = 0.75
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, PLACES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, PLACES, dtype=np.uint64)
#: Shingles hashed at a time, few enough to stay in the processor's cache.
STEP = 1 << 15


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of PLACES 32-bit numbers for each text; all ones where a text has no words."""
    return np.concatenate([np.zeros((0, PLACES), np.uint32), *map(_signatures, slices(texts))])


def _signatures(texts: pa.Array) -> np.ndarray:
    hashes, splits = shingles(texts)
    counts = np.diff(splits)
    out = np.full((len(counts), PLACES), 2**32 - 1, np.uint32)
    at = 0
    while at < len(counts):
        end = max(at + 1, int(np.searchsorted(splits, splits[at] + STEP, "right")) - 1)
        full = at + np.flatnonzero(counts[at:end])
        if len(full):
            part = hashes[splits[at] : splits[end]]
            least = np.minimum.reduceat
            for k in range(PLACES):
                out[full, k] = least(part * _FACTORS[k] + _SHIFTS[k], splits[full] - splits[at]) >> np.uint64(32)
        at = end
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).mean(axis=1)


def fingerprint(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text, as an array of PLACES numbers.

    Null and wordless texts share one fingerprint.  Rows and other columns stay; a
    column named ``output`` is replaced.
    """

    def of(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * PLACES), pa.array(signatures(texts).ravel().astype(np.int64)))

    return in_small_batches(docs).withColumn(output, F.arrow_udf(of, "array<long>")(F.col(text)))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """Pairs (leader, member, jaccard) of near duplicates: each document beside the least key in each of its bands.

    Documents that agree on a band of their fingerprints are joined to the first
    of them, so a group of any size gives at most one pair a member and band.  The
    Jaccard likeness of each pair comes from the full shingle sets.  Documents
    without words, or with a null key, are in no pair.
    """

    def sets(texts: pa.Array) -> pa.Array:
        each = []
        for part in slices(texts):
            hashes, splits = shingles(part)
            each += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(splits, splits[1:], strict=False)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, each)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *each])))

    known = docs.where(F.col(key).isNotNull() & F.regexp_like(F.col(text), F.lit(r"[^\x20\x09-\x0D]"))).select(F.col(key).alias("member"), F.col(text).alias("_text"))
    marked = fingerprint(known, "_text", "_places").drop("_text")
    bands = F.array(*(F.xxhash64(F.lit(k), F.slice("_places", k * BAND + 1, BAND)) for k in range(PLACES // BAND)))
    banded = marked.select("member", F.explode(bands).alias("_band"))
    leaders = banded.groupBy("_band").agg(F.min("member").alias("leader"))
    pairs = banded.join(leaders, "_band").where("leader < member").select("leader", "member").distinct()
    sized = known.select("member", F.arrow_udf(sets, "array<long>")(F.col("_text")).alias("_set"))
    both = pairs.join(sized, "member").join(sized.toDF("leader", "_leader_set"), "leader")
    shared = F.size(F.array_intersect("_set", "_leader_set"))
    return both.select("leader", "member", (shared / (F.size("_set") + F.size("_leader_set") - shared)).alias("jaccard")).where(F.col("jaccard") >= similar)


EDITED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _beside_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of a sorted partition beside the one after it; rows that only follow yield nothing."""
    before: tuple | None = None
    for batch in batches:
        ids, texts, follows = (batch.column(name).to_pylist() for name in ("doc_id", "text", "follows"))
        if not ids:
            continue
        places = signatures(batch.column("text"))
        texts = [x or "" for x in texts]
        if before:
            ids, texts, follows, places = [before[0], *ids], [before[1], *texts], [before[2], *follows], np.vstack([before[3], places])
        before = ids[-1], texts[-1], follows[-1], places[-1:]
        own = [k for k in range(len(ids) - 1) if not follows[k]]
        if not own:
            continue
        edited = [texts[k][: len(texts[k]) - len(texts[k]) // 4] + texts[k + 1][: len(texts[k]) // 4] for k in own]
        changed = signatures(pa.array(edited, pa.large_string()))
        here, after = places[own], places[[k + 1 for k in own]]
        yield pa.RecordBatch.from_arrays([
            pa.array([ids[k] for k in own], pa.int64()), pa.array([len(texts[k]) for k in own], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
            pa.array([x.tobytes().hex() for x in here]), pa.array([x.tobytes().hex() for x in changed]),
            pa.array(likeness(here, changed)), pa.array(likeness(here, after)),
        ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def edit_likeness(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """Fingerprint every document, and again with its last quarter replaced by the beginning of the next one.

    Documents follow each other by ascending doc_id (null first, equal ones by
    text), and the first follows the last.  The ids are cut into ranges of about
    equal size; texts are dealt out once, a range to a task, with the first
    document of each range also sent to the range before it.
    """
    spark = docs.sparkSession
    docs = in_small_batches(docs).select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("place"))
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.select(F.percentile_approx("place", [k / slices for k in range(1, slices)] or [0.5], F.lit(100 * slices))).first()[0] or []
    edges = np.unique(np.array(edges, np.int64))

    def slice_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, places.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    firsts = docs.groupBy(F.arrow_udf(slice_of, "int")("place").alias("slice")).agg(F.min("place")).sort("slice").collect()
    # the slice that needs a document as the follower of its last one
    wanted = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    def copies(places: pa.Array) -> pa.Array:
        own = slice_of(places).to_pylist()
        rows = [[{"slice": k, "follows": False}, *([{"slice": wanted[x], "follows": True}] if x in wanted else [])] for k, x in zip(own, places.to_pylist(), strict=True)]
        return pa.array(rows, pa.list_(pa.struct({"slice": pa.int32(), "follows": pa.bool_()})))

    dealt = docs.select("doc_id", "text", "place", F.inline(F.arrow_udf(copies, "array<struct<slice:int,follows:boolean>>")("place")))
    ordered = dealt.repartitionById(len(edges) + 1, F.col("slice")).sortWithinPartitions("follows", "place", "text")
    return ordered.select("doc_id", "text", "follows").mapInArrow(_beside_next, EDITED)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document are."""
    return edit_likeness(read_table(spark, folder, "documents"))
