"""Licence scans: whole texts and notice lines looked up by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and in
whose copyright they state.  The canonical form drops all that, so a digest of it
finds the licence by a plain hash join.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.tables import read_table

#: Spellings that licence texts use for each other, canonical form last.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "organisation": "organization", "authorised": "authorized",
    "favour": "favor", "merchantibility": "merchantability", "non infringement": "noninfringement", "non commercial": "noncommercial", "https": "http", "v": "version",
    "copyright holders": "copyright holder",
}
#: One-line notices that name a licence, with its SPDX identifier.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
    "Released under the MIT License": "MIT",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
}
#: A line that states a holder or a year of copyright, or reserves all rights. Licences also speak of "copyright notices" and
#: "copyright holders", and of "(c)" as a third item, which a line break may put first.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\n(©]*(?:©|\(c\)\s*(?:copyright|[\[<{]?(?:\d{4}|y{4}|year))"
    r"|copyright\b(?!\s+(?:notices?|holders?|owners?|laws?|licen[cs]es?|statements?|interest|disclaimer|treaty|and|or|in|to|on|is|as|does|permission)\b)\s*(?:\(c\)|©|[\[<{]|\d{4}|by\b|(?-i:\p{Lu})))[^\n]*$"
    r"|^[^\p{L}\n]*all rights reserved\.?[^\p{L}\n]*$"
)
#: A first line of a few words that names the licence.
TITLE_LINE = r"(?i)\A\s*+(?:[^\s]++[^\S\n]++){0,7}[^\s]*licen[cs]e[^\s]*+(?:[^\S\n]++[^\s]++){0,3}+[^\S\n]*+\n"
#: Copies often leave out what follows this line: how to apply the licence.
TERMS_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower-case words of a text, one space apart, without copyright lines and in one spelling; null counts as empty."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, " ")
    words = F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, common in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {common} "))
    return F.trim(words)


def canonical_text(text: Column) -> Column:
    """``canonical`` of a whole licence text, with or without its title."""
    untitled = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, " "), TITLE_LINE, "")
    return canonical(untitled)


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that come with the library: licence (SPDX identifier), text, is_notice."""
    folder = resources.files("kilowatt.llm") / "licence_texts"
    texts = [(x.name.removesuffix(".txt"), x.read_text(encoding="utf-8"), False) for x in sorted(folder.iterdir(), key=lambda x: x.name) if x.name.endswith(".txt")]
    terms = [(name, text[: text.index(TERMS_END) + len(TERMS_END)], False) for name, text, _ in texts if TERMS_END in text]
    notices = [(name, line, True) for line, name in NOTICES.items()] + [(name, f"SPDX-License-Identifier: {name}", True) for name, _, _ in texts]
    return spark.createDataFrame([*texts, *terms, *notices], "licence string, text string, is_notice boolean")


def scan(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licence`` (whose whole text this is, else null) and ``notices`` (licences named by lines of the text, sorted).

    ``known`` has licence, text and is_notice.  Texts without words match nothing.
    Rows, repeats included, and other columns stay; columns with the added names
    are replaced.
    """
    whole = known.where("not is_notice").groupBy(F.sha2(canonical_text(F.col("text")), 256).alias("_digest")).agg(F.min("licence").alias("licence"))
    lines = known.groupBy(F.sha2(canonical(F.col("text")), 256).alias("_line_digest")).agg(F.min("licence").alias("_named"))
    docs = docs.drop("licence", "notices")
    keyed = docs.withColumn("_text_key", F.xxhash64(text))
    # only lines that speak of a licence can be notices
    noted = keyed.where(F.regexp_like(F.col(text), F.lit("(?i)licen[cs]e")))
    noted = noted.select("_text_key", F.explode(F.array_distinct(F.filter(F.split(text, r"\n"), lambda x: F.regexp_like(x, F.lit("(?i)licen[cs]e"))))).alias("_line"))
    found = noted.select("_text_key", F.sha2(canonical(F.col("_line")), 256).alias("_line_digest")).join(lines, "_line_digest")
    found = found.groupBy(F.col("_text_key").alias("_noted_key")).agg(F.sort_array(F.collect_set("_named")).alias("notices"))
    rows = keyed.withColumn("_digest", F.sha2(canonical_text(F.col(text)), 256)).join(whole, "_digest", "left")
    return rows.join(found, F.col("_text_key") == F.col("_noted_key"), "left").select(*docs.columns, "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is a copy of, and those that its lines name."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan(docs, known_licences(spark)).select("doc_id", "licence", "notices")
