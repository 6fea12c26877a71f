"""Token ids of a corpus in binary files, with Elias-Fano encoded document borders.

A file holds the ids of neighbouring documents in one array, two bytes each where the
vocabulary allows, and two ascending sequences: where each document ends and the
documents' keys.  Both take a few bits a document and give any of them by select, so a
training job finds document k without a table of 64-bit offsets.  Files are written
and read by Spark's own sources, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from kilowatt.llm.elias_fano import Ascending, encode
from kilowatt.llm.tables import in_small_batches, read_table
from kilowatt.llm.words import slices
from kilowatt.plans.storage import ensure_checkpoint_dir, join_small, run_dir

#: Magic, bytes of an id, place among the files, documents without a key, least key, documents, ids.
HEAD = struct.Struct("<8sQqQqQQ")
MAGIC = b"TOKENIDS"
#: Ids in a file at most, unless one document has more.
FILE_IDS = 1 << 23
#: Words remembered by a worker; beyond it, it starts afresh.
REMEMBERED = 400_000
#: Letters up to here are composed, and have one lower-case letter each.
LAST_PLAIN = "į"


class WordIds(dict):
    """Token ids, four bytes each, of words between white space.

    Only for vocabularies that drop white space, so that words are tokenised independently,
    put all letters in lower case, and part letters from punctuation.  Most words are a run
    of letters and some punctuation; their letters go straight to the library's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = {k: to_bytes.pre_tokenize_str(chr(k))[0][0] for k in range(128, ord(LAST_PLAIN) + 1) if chr(k).isalpha()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        letters = word.rstrip(".,;:!?")
        if letters.isalpha() and max(letters) <= LAST_PLAIN:
            ids = [x.id for x in self.tokenizer.model.tokenize(letters.lower().translate(self.bytes))]
            found = array("I", ids).tobytes() + (self[word[len(letters) :]] if len(letters) < len(word) else b"")
        else:
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found


@functools.lru_cache(2)
def load(path: str) -> tuple[Tokenizer, WordIds | None]:
    """The tokenizer, and its words' ids if it tokenises words independently."""
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    steps = json.dumps([rules["normalizer"], rules["pre_tokenizer"]])
    by_word = rules["model"].get("end_of_word_suffix") and '"Lowercase"' in steps and '"ByteLevel"' in steps and '"behavior": "Removed", "invert": true' in steps
    return tokenizer, WordIds(tokenizer) if by_word else None


def text_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a batch, and how many each text has."""
    tokenizer, words = load(path)
    texts = texts.fill_null("")
    if words is None:
        found = [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)
    split = pc.ascii_split_whitespace(texts)
    each = split.flatten().dictionary_encode()
    # white space at the ends of a text leaves empty words, which have no ids
    known = [words[x] if x else b"" for x in each.dictionary.to_pylist()]
    ids = np.frombuffer(b"".join(known), np.uint32)
    lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
    starts = np.cumsum(lengths) - lengths
    word = each.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths[word])])
    taken = np.repeat(starts[word] - ends[:-1], lengths[word]) + np.arange(ends[-1])
    borders = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    return ids[taken], np.diff(ends[borders])


def packed_ids(texts: pa.Array, path: str, end_id: int | None, kind: str) -> pa.Array:
    """Token ids of each text as little-endian numbers of type ``kind``, with ``end_id`` behind each text."""
    found = []
    for part in slices(texts, 1 << 24):
        ids, counts = text_ids(part, path)
        ends = np.cumsum(counts)
        if end_id is not None:
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
        data, size = ids.astype(kind).tobytes(), np.dtype(kind).itemsize
        found += [data[a * size : b * size] for a, b in itertools.pairwise([0, *ends.tolist()])]
    return pa.array(found, pa.binary())


def file_of(keys: list[int | None], ids: list[bytes], kind: str, place: int) -> bytes:
    """One file of documents in ascending order of their keys, those without a key first."""
    width = np.dtype(kind).itemsize
    known = [x for x in keys if x is not None]
    least = known[0] if known else 0
    ends = np.cumsum([len(x) // width for x in ids])
    head = HEAD.pack(MAGIC, width, place, len(keys) - len(known), least, len(keys), int(ends[-1]))
    return b"".join([head, encode(ends), encode(np.array([x - least for x in known], np.int64)), *ids])


class TokenFile:
    """Reads one file: its documents' keys, their borders, and the ids between them."""

    def __init__(self, data: bytes):
        magic, width, self.place, self.nulls, self.least, self.n, self.n_ids = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.ends = Ascending(data, HEAD.size)
        self.keys = Ascending(data, self.ends.end)
        self.ids = np.frombuffer(data, f"<u{width}", self.n_ids, self.keys.end)

    def borders(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where these documents, counted from 0, start and end among the ids."""
        documents = np.asarray(documents, np.int64)
        starts = np.zeros(len(documents), np.int64)
        starts[documents > 0] = self.ends.select(documents[documents > 0] - 1)
        return starts, self.ends.select(documents)

    def key_list(self) -> list[int | None]:
        return [None] * self.nulls + (self.keys.select(np.arange(self.keys.n)) + self.least).tolist()


def head_facts(contents: pa.Array) -> pa.Array:
    """Place among the files and number of ids of each file, from its first bytes."""
    heads = [HEAD.unpack_from(x.as_buffer()) for x in contents]
    return pa.StructArray.from_arrays([pa.array([x[k] for x in heads], pa.int64()) for k in (2, 6)], ["place", "n_ids"])


def write_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, key: str = "doc_id", text: str = "text", file_ids: int = FILE_IDS) -> None:
    """Write the token ids of every whole text to new files under ``path``, in ascending order of ``key``.

    A null or empty text has no ids but ``end_id``.  Documents without a key come first,
    repeated ones stay, in no set order among equal keys.  Keys are integers that lie less
    than 2**63 apart.  Special tokens in a text count as the library takes them.
    """
    kind = "<u2" if load(tokenizer)[0].get_vocab_size() <= 1 << 16 else "<u4"
    width = np.dtype(kind).itemsize
    pack = F.arrow_udf(lambda texts: packed_ids(texts, tokenizer, end_id, kind), "binary")
    # ranges found from the keys alone: Spark's own way to deal out by ranges would run the tokenizer twice
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = (docs.agg(F.percentile_approx(F.col(key).cast("long"), [k / n for k in range(1, n)], 20 * n)).first()[0] if n > 1 else None) or []
    range_of = F.arrow_udf(lambda keys: pa.array(np.searchsorted(np.array(borders, np.int64), keys.fill_null(-(1 << 63)).to_numpy()).astype(np.int32)), "int")
    packed = in_small_batches(docs).select(F.col(key).cast("long").alias("key"), range_of(F.col(key).cast("long")).alias("range"), pack(F.col(text)).alias("ids"))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, keys, ids, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for k, x in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if ids and size + len(x) > file_ids * width:
                    yield pa.RecordBatch.from_arrays([pa.array([file_of(keys, ids, kind, place)], pa.binary())], ["content"])
                    place, keys, ids, size = place + 1, [], [], 0
                keys.append(k)
                ids.append(x)
                size += len(x)
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([file_of(keys, ids, kind, place)], pa.binary())], ["content"])

    made = packed.repartitionById(n, "range").sortWithinPartitions("key").select("key", "ids").mapInArrow(files, "content binary")
    # a text line holds any bytes; with one line a file, each file is what ``file_of`` made and a line end
    made.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents (key, start, n_tokens, ids) from the files under ``path``.

    ``start`` is the number of ids of all documents before, over all files; ``ids`` holds
    unsigned 32-bit numbers, little-endian.
    """
    ensure_checkpoint_dir(spark)
    # a task that had no documents leaves an empty file
    found = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")

    # one row a file
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    facts = F.arrow_udf(head_facts, "struct<place:long,n_ids:long>")
    heads = found.select("path", facts(F.substring("content", 1, HEAD.size)).alias("head")).select("path", "head.*")
    bases = heads.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base")).checkpoint()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, base in zip(batch.column("content"), batch.column("base").to_pylist(), strict=True):
                file = TokenFile(content.as_buffer())
                keys = file.key_list()
                starts, ends = file.borders(np.arange(file.n))
                for a in range(0, file.n, 1000):
                    part = slice(a, a + 1000)
                    ids = [file.ids[x:y].astype("<u4").tobytes() for x, y in zip(starts[part], ends[part], strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[part], pa.int64()), pa.array(starts[part] + base), pa.array((ends - starts)[part]), pa.array(ids, pa.binary())], [key, "start", "n_tokens", "ids"])

    return join_small(found, bases, "path", "inner").select("content", "base").mapInArrow(documents, f"`{key}` long, start long, n_tokens long, ids binary")


#: Stands behind each document of a training file.
END_ID = 2


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to files, read them back, and return each document's place and checksum."""
    path = os.path.join(run_dir(spark, "token_files", folder), "ids")
    write_files(read_table(spark, folder, "documents"), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return read_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
