"""Exact self-join of texts on the Jaccard similarity of their 5-word shingle sets.

Candidates come from PartEnum signatures.  Sets of similar size that are similar
enough differ in a bounded number of shingles.  The space of shingles is cut
into more parts than that, so at least one part is equal in both sets; each
set's signatures are its parts, and similar sets share one.

The work stays in proportion to the texts:

* Texts with equal shingle sets are one class, joined once.
* A shingle that no other class has can only count against a pair.  Classes with
  too many of those have no partner and drop out before signatures are made.
* Shingles of its own count against every pair of a class, so they are set aside and
  only the rest is cut into parts, with so many fewer differences left to allow.
* With signatures in one order, rare before common, the first that two sets share has
  only unequal ones before it.  Sets leave out signatures too far back for any partner,
  and two sets are a pair only where they meet early enough for their own shingles.
  Passages that thousands of texts share bring none together.
* Within a signature, each class is first compared with one leader, the class with
  the fewest shingles of its own.  Other pairs are compared only between classes
  that these links have not already brought together, and whose sketches don't rule
  a link out.

Every candidate is checked on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatt.llm.tables import in_small_batches, read_table
from kilowatt.llm.words import mix, shingles, slices
from kilowatt.operators.components import connected
from kilowatt.plans.storage import ensure_checkpoint_dir, join_small

#: Shared shingles over all shingles of a pair, in hundredths.
SIMILAR = 75
#: The first look for partners takes so many tenths of all shingles; at least 100 - SIMILAR hundredths are needed to rule a set out.
FIRST_LOOK = 3
#: 64-bit numbers in the sketch of a set.
SKETCH = 8


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(values))


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Of each text, its distinct shingles, sorted, and one number for all of them, equal for equal sets."""
    for part in slices(texts):
        hashes, splits = shingles(part)
        for a, b in zip(splits, splits[1:], strict=False):
            found = np.unique(hashes[a:b])
            yield int(mix(mix(found + np.uint64(b - a > 0)).sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0]) if len(found) else 0, found


def set_facts(texts: pa.Array) -> pa.Array:
    facts = np.array([(key, len(found)) for key, found in shingle_sets(texts)], np.int64).reshape(-1, 2)
    return pa.StructArray.from_arrays([pa.array(facts[:, 0]), pa.array(facts[:, 1])], ["set_key", "n_shingles"])


def _with_shingles(sets: Iterator[tuple[int, np.ndarray]]) -> pa.Array:
    sets = list(sets)
    return pa.StructArray.from_arrays([pa.array([key for key, _ in sets], pa.int64()), _lists([found for _, found in sets])], ["set_key", "shingles"])


def in_first_look(shingle: Column) -> Column:
    """The rule of first_shingles for a column of signed numbers."""
    return F.pmod(F.shiftrightunsigned(shingle, 1), F.lit(10)) < FIRST_LOOK


def first_shingles(texts: pa.Array) -> pa.Array:
    return _with_shingles((key, x[(x >> np.uint64(1)) % np.uint64(10) < FIRST_LOOK]) for key, x in shingle_sets(texts))


def keyed_shingles(texts: pa.Array) -> pa.Array:
    return _with_shingles(shingle_sets(texts))


def size_bands(most: int, similar: int = SIMILAR) -> np.ndarray:
    """Greatest sizes of the bands, so that similar sets lie in one band or in neighbours."""
    ends = [1]
    while ends[-1] < most:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // similar))
    return np.array(ends)


SIGNATURES = "array<struct<next_band:int,parts:int,differ:int,signature:long>>"


def signatures(shared: np.ndarray, size: int, bands: np.ndarray, similar: int = SIMILAR) -> list[tuple[int, int, int, np.ndarray]]:
    """Signatures of a set of ``size`` shingles, from those that it shares with others: one for each part that has any.

    They come once for each band where partners may be (0: the set's own, 1: the
    next), with their number and in how many parts a partner may differ.
    """
    found = []
    own = int(np.searchsorted(bands, size))
    for band in (own, own + 1):
        most = int(bands[band])
        partner = min(most, size * 100 // similar)
        differ = (size + partner) * (100 - similar) // (100 + similar) - (size - len(shared))
        if differ < 0:
            continue
        # two fifths more than the most differences, as some parts stay empty
        parts = 2 + 14 * most * (100 - similar) // (5 * (100 + similar))
        tag = mix(np.array([band + 1], np.uint64))
        where = (shared >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(where, kind="stable")
        where, values = where[order], mix(shared[order] ^ tag)
        starts = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
        marks = mix(np.add.reduceat(values, starts) + where[starts])
        count = len(starts)
        if count <= differ:
            # so many parts are empty that the equal ones may all be: two such sets meet on any shingle that they share, at any place
            marks, count, differ = np.concatenate([marks, mix(values + np.uint64(1))]), 0, 0
        found.append((band - own, count, differ, marks.view(np.int64)))
    return found


def signature_lists(sets: pa.Array, sizes: pa.Array, bands: np.ndarray, similar: int) -> pa.Array:
    found = [signatures(np.asarray(x.values, np.int64).view(np.uint64), size, bands, similar) for x, size in zip(sets, sizes.to_pylist(), strict=True)]
    lengths = [len(x[-1]) for y in found for x in y]
    columns = [np.repeat(np.array([x[k] for y in found for x in y], np.int32), lengths) for k in range(3)]
    marks = np.concatenate([np.zeros(0, np.int64), *(x[-1] for y in found for x in y)])
    rows = pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(marks)], ["next_band", "parts", "differ", "signature"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(sum(len(x[-1]) for x in y) for y in found)]), pa.int32()), rows)


def _shingles_of_one(rows: DataFrame) -> DataFrame:
    """By set_key, how many of the shingles (set_key, shingle) no other set has, or a few less.

    Shingles go by 48 of their bits, which takes less disk; two that agree on them count as shared.
    """
    owners = rows.groupBy(F.col("shingle").bitwiseAND(F.lit(-1 << 16)).alias("shingle")).agg(F.min("set_key").alias("_owner"), F.max("set_key").alias("_other")).where("_owner = _other")
    return owners.groupBy("_owner").agg(F.count("*").alias("own"))


def _with_partners(classes: DataFrame, rows: DataFrame, similar: int) -> DataFrame:
    """Add the number of own shingles to classes, and drop those that have too many for any partner."""
    alone = _shingles_of_one(rows).withColumnRenamed("own", "_more")
    found = classes.join(alone, F.col("set_key") == F.col("_owner"), "left").drop("_owner")
    found = found.withColumn("own", F.col("own") + F.coalesce("_more", F.lit(0))).drop("_more")
    return found.where(100 * (F.col("n_shingles") - F.col("own")) >= similar * F.col("n_shingles")).checkpoint()


def _may_link(similar: int) -> Column:
    """Whether a pair (a, b) of group members can be similar enough if this is the first signature that they share.

    The band in which they meet must be that of the larger set.  Their own shingles
    differ, and so does at least one more for each earlier signature of either.
    """
    differ = F.greatest("a.place", "b.place", F.lit(0)) + F.col("a.own") + F.col("b.own")
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    return ((100 + similar) * differ <= (100 - similar) * sizes) & (F.col("a.next_band") + F.col("b.next_band") < 2)


def odd_places(sets: pa.Array) -> pa.Array:
    """A sketch of each set: its shingles fall on 64 * SKETCH places, and each place says whether it got an odd number.

    Shingles that two sets share cancel out, so they differ in at least as many shingles
    as their sketches in places.
    """
    found = np.zeros((len(sets), 64 * SKETCH), np.uint8)
    values, lengths = np.asarray(sets.flatten(), np.int64).view(np.uint64), np.asarray(sets.value_lengths())
    np.add.at(found, (np.repeat(np.arange(len(sets)), lengths), (values >> np.uint64(7)) % np.uint64(64 * SKETCH)), 1)
    packed = np.packbits(found & 1, axis=1).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(packed[:, k])) for k in range(SKETCH)], [f"odd{k}" for k in range(SKETCH)])


def _near_enough(similar: int) -> Column:
    """Whether the sketches of a pair (a, b) leave it possible that it is similar enough."""
    differ = sum((F.bit_count(F.col(f"a.odd{k}").bitwiseXOR(F.col(f"b.odd{k}"))) for k in range(SKETCH)), F.col("a.own") + F.col("b.own"))
    return (100 + similar) * differ <= (100 - similar) * (F.col("a.n_shingles") + F.col("b.n_shingles"))


def _links(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shared").alias("_a"), F.col("n_shingles").alias("_size"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shared").alias("_b"), F.col("n_shingles").alias("_other_size"))
    both = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(right, "b").join(left, "a").where(100 * both >= similar * (F.col("_size") + F.col("_other_size") - both)).select("a", "b")


def candidate_groups(sets: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Members (signature, set_key, n_shingles, own, next_band, place) of the signatures that several sets share.

    ``place`` is how many signatures of the set are rarer.  Those too far back to be
    the first that it shares with a partner are left out.
    """
    most = sets.agg(F.max("n_shingles")).first()[0] or 1
    bands = size_bands(2 * most + 2, similar)
    marks = F.arrow_udf(lambda x, y: signature_lists(x, y, bands, similar), SIGNATURES)
    marked = sets.select("set_key", "n_shingles", "own", F.inline(marks("shared", "n_shingles")))
    met = marked.withColumn("_sets", F.count("*").over(Window.partitionBy("signature"))).where("_sets > 1")
    common_first = Window.partitionBy("set_key", "next_band").orderBy(F.desc("_sets"), "signature")
    placed = met.withColumn("place", F.col("parts") - F.row_number().over(common_first)).where("place <= differ")
    return placed.drop("_sets", "parts", "differ").checkpoint()


def similar_sets(sets: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """(set_key, component) of the sets that are linked with others, from (set_key, n_shingles, own, shared)."""
    groups = candidate_groups(sets, similar)
    odd = F.arrow_udf(odd_places, f"struct<{','.join(f'odd{k}:long' for k in range(SKETCH))}>")
    member = F.struct("own", "set_key", "n_shingles", "next_band", "place")
    led = groups.select(F.min(member).over(Window.partitionBy("signature")).alias("a"), member.alias("b")).where("a.set_key != b.set_key").where(_may_link(similar))
    led = led.select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")).distinct().checkpoint()
    links = _links(led, sets, similar).checkpoint()

    joined = connected(links)
    labelled = join_small(groups, joined, F.col("set_key") == F.col("node")).withColumn("component", F.coalesce("component", "set_key")).drop("node")
    whole = Window.partitionBy("signature")
    open_groups = labelled.withColumns({"_least": F.min("component").over(whole), "_most": F.max("component").over(whole)}).where("_least < _most").drop("_least", "_most")
    # sketches only for the classes that are still compared
    sketched = join_small(open_groups, sets.join(open_groups.select("set_key").distinct(), "set_key", "left_semi").select("set_key", odd("shared").alias("odd")).checkpoint(), "set_key", "inner").select("*", "odd.*").drop("odd").checkpoint()
    rest = sketched.alias("a").join(sketched.alias("b"), "signature").where("a.component < b.component").where(_may_link(similar)).where(_near_enough(similar))
    rest = rest.select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")).distinct()
    tested = led.unionByName(led.select(F.col("b").alias("a"), F.col("a").alias("b")))
    more = _links(rest.join(tested, ["a", "b"], "left_anti"), sets, similar).checkpoint()
    if more.isEmpty():
        return joined.withColumnRenamed("node", "set_key")
    return connected(links.unionByName(more)).withColumnRenamed("node", "set_key")


def _sets_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes with their shingles, from the text of their first document."""
    # else Spark moves the filter below the function and hashes every text twice
    hashed = F.arrow_udf(keyed_shingles, "struct<set_key:long,shingles:array<long>>").asNondeterministic()
    texts = join_small(docs, classes, F.col("_id").eqNullSafe(F.col("_first")) & (F.col("_text_key") == F.col("_first_key")), "inner")
    sets = texts.select(*classes.columns, hashed("_text").alias("_set"))
    return sets.where("set_key = _set.set_key").select(*classes.columns, "_set.shingles")


def _without_own(sets: DataFrame, similar: int) -> DataFrame:
    """Sets (set_key, n_shingles, own, shared): the shingles that other sets have too, and how many there are besides.

    Sets with too many of their own for any partner drop out.
    """
    rows = sets.select("set_key", F.explode("shingles").alias("shingle"))
    owners = rows.groupBy("shingle").agg(F.min("set_key").alias("_owner"), F.max("set_key").alias("_other")).where("_owner = _other")
    alone = owners.groupBy("_owner").agg(F.collect_list("shingle").alias("_alone"))
    both = sets.join(alone, F.col("set_key") == F.col("_owner"), "left")
    shared = F.when(F.col("_alone").isNull(), F.col("shingles")).otherwise(F.array_except("shingles", "_alone"))
    parted = both.select("set_key", "n_shingles", shared.alias("shared")).withColumn("own", F.col("n_shingles") - F.size("shared"))
    return parted.where(100 * F.size("shared") >= similar * F.col("n_shingles")).checkpoint()


def _key_of_first(text_key: str, key: str) -> Column:
    """The text key of a row with the least key, or of any row if all keys are null."""
    return F.coalesce(F.min_by(text_key, key), F.min(text_key))


def _grouped(docs: DataFrame, key: str, text: str, similar: int) -> DataFrame:
    """near_duplicate_groups with ``component``, which also tells groups without keys apart.

    Rows are told apart by _id and _text_key; component_id and _kept_key are those of one row of the group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = in_small_batches(docs).select(F.col(key).alias("_id"), F.col(text).alias("_text"), F.xxhash64(text).alias("_text_key"))
    facts = docs.select("_id", "_text_key", F.arrow_udf(set_facts, "struct<set_key:long,n_shingles:long>")("_text").alias("_facts")).select("_id", "_text_key", "_facts.*").checkpoint()
    first = [F.min("_id").alias("_first"), _key_of_first("_text_key", "_id").alias("_first_key")]
    classes = facts.where("n_shingles > 0").groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"), *first, F.lit(0).cast("long").alias("own")).checkpoint()

    struct = "struct<set_key:long,shingles:array<long>>"
    looked = docs.select(F.arrow_udf(first_shingles, struct)("_text").alias("_set")).select("_set.set_key", F.explode("_set.shingles").alias("shingle"))
    hopeful = _with_partners(classes, looked, similar)
    rest = _sets_of(docs, hopeful).select("set_key", F.explode("shingles").alias("shingle")).where(~in_first_look(F.col("shingle")))
    hopeful = _with_partners(hopeful, rest, similar)
    sets = _without_own(_sets_of(docs, hopeful).dropDuplicates(["set_key"]).checkpoint(), similar)

    groups = classes.join(similar_sets(sets, similar), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    firsts = groups.groupBy("component").agg(F.min("_first").alias("component_id"), _key_of_first("_first_key", "_first").alias("_kept_key"))
    named = groups.join(firsts, "component").select("set_key", "component", "component_id", "_kept_key")
    rows = facts.join(named, (facts["set_key"] == named["set_key"]) & (facts["n_shingles"] > 0), "left")
    return rows.select("_id", "_text_key", "n_shingles", facts["set_key"], "component", "component_id", "_kept_key")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: int = SIMILAR) -> DataFrame:
    """(key, n_shingles, set_key, component_id) of every document.

    ``n_shingles`` is the number of distinct 5-word shingles; a text with fewer
    words has one, a null or wordless text none and no links.  Two documents link
    if they share at least ``similar`` hundredths of their joint shingles.
    ``component_id`` is the least key that links reach, the document's own
    included; null only if all of those are null.  Repeated rows stay.
    """
    rows = _grouped(docs, key, text, similar)
    return rows.select(F.col("_id").alias(key), "n_shingles", "set_key", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with the least doc_id that the group has.

    Rows are judged by doc_id and text together, as several texts may share an id or
    have none.  Documents without words are in no group and all stay.
    """
    rows = _grouped(docs, "doc_id", "text", SIMILAR).where("n_shingles > 0")
    kept = F.when(F.col("_id").eqNullSafe(F.col("component_id")) & (F.col("_text_key") == F.col("_kept_key")), F.col("component"))
    # rows to leave out, and those to keep (they have a _component) that come more than once
    spare = rows.groupBy("_id", F.col("_text_key").alias("_spare_key")).agg(F.max(kept).alias("_component"), F.count("*").alias("_rows"))
    spare = spare.where("_component is null or _rows > 1").drop("_rows").checkpoint()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_spare_key"))
    once = join_small(keyed, spare, same, "left_anti").select(docs.columns)
    repeated = join_small(keyed, spare.where("_component is not null"), same, "inner").dropDuplicates(["_component"]).select(docs.columns)
    return once.unionByName(repeated)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set and the group of near duplicates that it belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
