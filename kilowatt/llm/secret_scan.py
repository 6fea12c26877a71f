"""Secrets in texts: assigned passwords and tokens, cloud access keys, long hex strings, checksummed tokens.

One Aho-Corasick pass over the lower-cased text finds the keywords; only there
are the regular expressions tried, anchored at the keyword.  Tokens that carry a
checksum of their own count only if it is right.  Long hex strings have no
keyword and are searched for directly.
"""

from __future__ import annotations

import functools
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.tables import in_small_batches, read_table

#: Kinds of spans, in the order that they are listed in where they start together.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checksummed", "private_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Prefixed tokens of code hosts and package registries: 30 random characters, then their CRC-32 in base 62.
CHECKSUMMED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+-----END (?:[A-Z]+ )?PRIVATE KEY-----")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checksummed": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "private_key": ("-----begin ",),
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checksummed": CHECKSUMMED, "private_key": PRIVATE_KEY}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<kind:string,start:int,end:int>>"
_UPPER_TO_LOWER = {x: x + 32 for x in range(ord("A"), ord("Z") + 1)}


def base62(value: int, width: int = 6) -> str:
    digits = ""
    while value or len(digits) < width:
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    return digits


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _holds(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return kind != "checksummed" or base62(zlib.crc32(match[1].encode())) == match[2]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of every secret of a text, in order; characters are code points."""
    lowered = text.lower()
    if len(lowered) != len(text):  # some letters have a longer lower case
        lowered = text.translate(_UPPER_TO_LOWER)
    found = [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _keywords().iter(lowered):
        start = last + 1 - length
        if start >= done[kind] and (match := PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if _holds(kind, match):
                found.append((start, KINDS.index(kind), match.end()))
    return sorted(found)


def _spans(texts: pa.Array) -> pa.Array:
    lists = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(x)] if x else [] for x in texts.to_pylist()]
    return pa.array(lists, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))


def _without_secrets(texts: pa.Array, mask: pa.Array) -> pa.Array:
    clean = []
    for text, cover in zip(texts.to_pylist(), mask.to_pylist(), strict=True):
        if found := find_secrets(text or ""):
            parts, at = [], 0
            for start, _, end in found:
                if start >= at:
                    parts += [text[at:start], cover]
                at = max(at, end)
            text = "".join([*parts, text[at:]])
        clean.append(text)
    return pa.array(clean, pa.string())


def scan(docs: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text: kind, start and end (exclusive) in code points, ordered by start.

    A null or empty text has none (an empty array).  Spans of different kinds may
    overlap, those of one kind never do.  Rows, repeats included, and all other
    columns stay; a column named ``output`` is replaced.
    """
    return in_small_batches(docs).withColumn(output, F.arrow_udf(_spans, SPANS)(F.col(text)))


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in the place of every secret; overlapping secrets get one. Texts without any stay as they are."""
    return in_small_batches(docs).withColumn(text, F.arrow_udf(_without_secrets, "string")(F.col(text), F.lit(mask)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their spans, and all spans."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
