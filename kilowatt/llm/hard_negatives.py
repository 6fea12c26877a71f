"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For each anchor the nearest rows of its own label are its positives; a hard negative has
another label and scores almost as high as a positive.  Each block of rows keeps, for every
dimension, its rows in the order of that component.  An anchor reads all these lists side
by side, from the end that its own component's sign favours, scores the rows that it meets,
and stops once no row that it hasn't met can score as high as those it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kilowatt.plans.storage import ensure_checkpoint_dir

#: Rows that one task keeps sorted lists of, and anchors that it takes at once.
BLOCK_ROWS = 1 << 17
#: Rows read from each list at first; every further step reads as many as all before.
FIRST_DEPTH = 64
#: A component becomes the floor of so many times itself.
SCALE = 256
LEAST = -(1 << 63)


class SortedLists:
    """For every dimension, a block's rows in ascending order of that component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)

    def best_first(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Rows not met before, their scores, and the most that any row not met yet can score.

        That is the sum over all dimensions of the anchor's component times the one where
        the list was left; each list is read from the end that raises the score.
        """
        n = len(self.vectors)
        rising, falling = np.flatnonzero(anchor > 0), np.flatnonzero(anchor <= 0)
        met = np.zeros(n, bool)
        at, end = 0, min(n, FIRST_DEPTH)
        while at < n:
            now = np.zeros(n, bool)
            now[self.order[rising, n - end : n - at]] = True
            now[self.order[falling, at:end]] = True
            rows = np.flatnonzero(now & ~met)
            met |= now
            left = np.concatenate([self.order[rising, n - end], self.order[falling, end - 1]])
            dims = np.concatenate([rising, falling])
            threshold = int(self.vectors[left, dims] @ anchor[dims]) if end < n else LEAST
            yield rows, self.vectors[rows] @ anchor, threshold
            at, end = end, min(n, 2 * end)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, ties by smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def nearest(lists: SortedLists, ids: np.ndarray, anchor_id: int, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's ``k`` nearest rows but itself."""
    found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for rows, scores, threshold in lists.best_first(anchor):
        other = ids[rows] != anchor_id
        found = best(np.concatenate([found[0], scores[other]]), np.concatenate([found[1], ids[rows][other]]), k)
        if len(found[0]) == k and threshold < found[0][-1]:
            break
    return found


def in_windows(lists: SortedLists, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, tops: np.ndarray, k: int, share: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``tops``, the ``k`` best allowed rows that score at most that and at least ``share`` hundredths of it."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in tops]
    for rows, scores, threshold in lists.best_first(anchor):
        # no window reaches above the highest top, or below the least share of one
        near = allowed[rows] & (100 * scores >= share * tops.min()) & (scores <= tops.max())
        scores, met = scores[near], ids[rows[near]]
        ends = True
        for w, top in enumerate(tops.tolist()):
            inside = (100 * scores >= share * top) & (scores <= top)
            if inside.any():
                found[w] = best(np.concatenate([found[w][0], scores[inside]]), np.concatenate([found[w][1], met[inside]]), k)
            full = len(found[w][0]) == k and threshold < found[w][0][-1]
            ends &= full or 100 * threshold < share * top or top < 0
        if ends:
            break
    return found


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one array; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return found


def _width(*tables: pa.Table) -> int:
    return max([1, *(int(n) for t in tables for n in t["vector"].combine_chunks().value_lengths().to_numpy())])


def whole_vectors(rows: DataFrame, is_anchor: Column, key: str, vector: str, label: str) -> DataFrame:
    """Rows (id, is_anchor, label, vector of integers) that can take part, one for each id.

    Left out are those without id, label or vector and those with a component that is null
    or not finite.  Of several rows with one id, that with the least label and vector stays.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    integers = F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    typed = whole.select(F.col(key).cast("long").alias("id"), is_anchor.alias("is_anchor"), F.struct(F.col(label).cast("long").alias("label"), integers.alias("vector")).alias("row"))
    return typed.groupBy("id").agg(F.max("is_anchor").alias("is_anchor"), F.min("row").alias("row")).select("id", "is_anchor", "row.*")


def mine(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5, negatives: int = 5, share: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all rows where ``is_anchor`` holds.

    A score is the inner product of the vectors' integers; it must fit 64 bits.  Positives
    are the ``positives`` best other rows of the anchor's label, all if there are fewer.
    For each, the ``negatives`` best rows of other labels that score at most as high as it
    and at least ``share`` hundredths of that are returned, best first.  Ties go to the
    smaller id.  A positive without such rows gives none.  Vectors of different lengths
    count as if the shorter ended in zeros.  ``whole_vectors`` says which rows take part.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    known = whole_vectors(rows, is_anchor, key, vector, label).checkpoint()
    # new names for the columns, as anchors meet the table that they come from
    anchors = known.where("is_anchor").select(*(F.col(x).alias(x) for x in ("id", "label", "vector")))
    blocks, parts = max(spark.sparkContext.defaultParallelism, -(-known.count() // block_rows)), max(1, -(-anchors.count() // block_rows))
    part_of_all = known.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).groupBy("block", "part")

    def for_every_block(asked: DataFrame) -> GroupedData:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
        return asked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), part).groupBy("block", "part")

    def near(block: pa.Table, asked: pa.Table) -> pa.Table:
        width, out = _width(block, asked), []
        ids, labels, vectors = block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], width)
        asked_ids, asked_labels, asked_vectors = asked["id"].to_numpy(), asked["label"].to_numpy(), _matrix(asked["vector"], width)
        for x in np.unique(asked_labels):
            own = labels == x
            if own.any():
                lists = SortedLists(vectors[own])
                for k in np.flatnonzero(asked_labels == x):
                    scores, found = nearest(lists, ids[own], asked_ids[k], asked_vectors[k], positives)
                    out.append((np.full(len(found), asked_ids[k]), found, scores))
        return pa.table([np.concatenate([np.zeros(0, np.int64), *(x[k] for x in out)]) for k in range(3)], ["anchor_id", "positive_id", "positive_score"])

    found = part_of_all.cogroup(for_every_block(anchors)).applyInArrow(near, "anchor_id long, positive_id long, positive_score long")
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    taken = found.withColumn("_place", first).where(F.col("_place") <= positives)
    pairs = taken.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    asking = anchors.join(pairs, F.col("id") == F.col("anchor_id")).drop("anchor_id")

    def hard(block: pa.Table, asked: pa.Table) -> pa.Table:
        width, out = _width(block, asked), []
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        if block.num_rows:
            lists = SortedLists(_matrix(block["vector"], width))
            for anchor, x, of, pairs in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), _matrix(asked["vector"], width), asked["positives"].to_pylist(), strict=True):
                tops = np.array([p["positive_score"] for p in pairs], np.int64)
                for p, (scores, found) in zip(pairs, in_windows(lists, ids, labels != x, of, tops, negatives, share), strict=True):
                    out.append([np.full(len(found), v, np.int64) for v in (anchor, p["positive_id"], p["positive_score"])] + [found, scores])
        return pa.table([np.concatenate([np.zeros(0, np.int64), *(x[k] for x in out)]) for k in range(5)], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    met = part_of_all.cogroup(for_every_block(asking)).applyInArrow(hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
