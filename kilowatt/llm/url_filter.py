"""URL filters: rules by host and path, and a text classifier for all other addresses.

Names in hosts are words run together.  A unigram model, counted over the titles
of all pages, splits them by the most likely sequence of words (Viterbi).  The
words of host and path then go through a multinomial naive Bayes model.  It
learns from addresses whose host holds a word that stands for unwanted content,
without seeing that word: what else such addresses say counts against others too.

Both models stay in Spark tables, joined to distinct names, hosts and paths, so every
word has its weight however large the tables are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.tables import read_table
from kilowatt.plans.storage import ensure_checkpoint_dir, join_small

#: Host, path and verdict; the longest rule that fits an address decides.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words in host names that stand for gambling, adult content, advertising, spam and malware.
UNWANTED = ("adult", "ads", "bets", "betting", "casino", "gambling", "jackpot", "malware", "phishing", "pills", "poker", "porn", "slots", "spam", "viagra", "warez", "xxx")
#: The most letters that a part of a host name can have. Longer ones are no names and stay one word.
LONGEST_LABEL = 63
LETTERS = r"(\p{L}+)"


def host(url: Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_and_verdict(rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits columns host and path; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for name, start, what in sorted(rules, key=lambda x: len(x[0] + x[1])):
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, f"{name}{start}").otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def word_costs(texts: DataFrame, text: str, extra: Sequence[str] = UNWANTED) -> DataFrame:
    """(word, cost): negative log probability of every word of all texts; ``extra`` words count as common ones."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(LETTERS))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").cast("double").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1.0
    common = texts.sparkSession.createDataFrame([(x, total / 1000) for x in extra], "word string, n double")
    return counts.unionByName(common).groupBy("word").agg((-F.log(F.max("n") / (total + 1))).alias("cost"))


def segment(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The most likely words that make up a name; an unknown stretch costs ``unknown``, and more for every letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + costs.get(name[start:end], unknown + 3.0 * (end - start)), start) for start in range(end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segmented(labels: DataFrame, costs: DataFrame) -> DataFrame:
    """(label, words) of distinct labels, each split with the costs of the words that it may hold."""
    short = labels.where(F.length("label") <= LONGEST_LABEL)
    pieces = "flatten(transform(sequence(1, length(label)), i -> transform(sequence(1, length(label) - i + 1), n -> substring(label, i, n))))"
    known = join_small(short.select("label", F.explode(F.array_distinct(F.expr(pieces))).alias("word")), costs, "word", "inner")
    known = known.groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("word", "cost"))).alias("_costs"))
    unknown = (costs.agg(F.max("cost")).first()[0] or 0.0) + 2.0

    def split(names: pa.Array, costs: pa.Array) -> pa.Array:
        return pa.array([segment(x, dict(y or ()), unknown) if len(x) <= LONGEST_LABEL else [x] for x, y in zip(names.to_pylist(), costs.to_pylist(), strict=True)], pa.list_(pa.string()))

    return labels.join(known, "label", "left").select("label", F.arrow_udf(split, "array<string>")("label", "_costs").alias("words"))


def naive_bayes(tokens: DataFrame) -> DataFrame:
    """(token, weight): log odds that a token adds for a block, from rows of (token, blocked, n addresses)."""
    bad, good = (F.sum(F.when(x, F.col("n")).otherwise(0)) for x in (F.col("blocked"), ~F.col("blocked")))
    counts = tokens.groupBy("token").agg(bad.alias("bad"), good.alias("good"))
    all_bad, all_good, kinds = (x or 0 for x in counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first())
    return counts.select("token", (F.log((F.col("bad") + 1) / float(all_bad + kinds + 1)) - F.log((F.col("good") + 1) / float(all_good + kinds + 1))).alias("weight"))


def judge(pages: DataFrame, costs: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, unwanted: Sequence[str] = UNWANTED, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every address.

    Without a rule, a host with an unwanted word is blocked, and so is an address that the
    classifier finds more like those than like others.  A null address, or one without
    ``://``, has an empty host and path; no rule fits it and it is allowed.  Rows and other
    columns stay; columns with the added names are replaced.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    parts = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    addresses = parts.where("host != ''").groupBy("host", "path").agg(F.count("*").alias("n")).checkpoint()
    labels = addresses.select("host").distinct().select("host", F.explode_outer(F.array_distinct(F.regexp_extract_all("host", F.lit(LETTERS)))).alias("label"))
    split = segmented(labels.where("label is not null").select("label").distinct(), costs).checkpoint()
    words = join_small(labels, split, "label").groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))
    listed = F.array(*map(F.lit, unwanted))
    hosts = words.select("host", F.arrays_overlap("words", listed).alias("blocked"), F.array_except("words", listed).alias("words")).checkpoint()

    marked = join_small(addresses, hosts.select("host", "blocked"), "host", "inner")
    totals = marked.groupBy("blocked").agg(F.sum("n").alias("n")).collect()  # two rows
    counts = {x.blocked: x.n for x in totals}
    prior = math.log((counts.get(True, 0) + 1) / (counts.get(False, 0) + 1))
    host_tokens = addresses.groupBy("host").agg(F.sum("n").alias("n")).join(hosts, "host").select("blocked", "n", F.explode("words").alias("word"))
    path_words = F.array_distinct(F.regexp_extract_all(F.lower("path"), F.lit(LETTERS)))
    path_tokens = marked.groupBy("path", "blocked").agg(F.sum("n").alias("n")).select("blocked", "n", F.explode(path_words).alias("word"))
    tokens = host_tokens.withColumn("token", F.concat(F.lit("host:"), "word")).unionByName(path_tokens.withColumn("token", F.concat(F.lit("path:"), "word")))
    weights = naive_bayes(tokens.select("token", "blocked", "n")).checkpoint()

    def scores(rows: DataFrame, key: str, words: Column) -> DataFrame:
        each = rows.select(F.col(key).alias(f"_{key}"), F.explode(words).alias("word")).withColumn("token", F.concat(F.lit(f"{key}:"), "word"))
        return join_small(each, weights, "token", "inner").groupBy(f"_{key}").agg(F.sum("weight").alias(f"_{key}_score"))

    by_host = hosts.select(F.col("host").alias("_name"), "blocked").join(scores(hosts, "host", F.col("words")), F.col("_name") == F.col("_host"), "left").select("_name", F.col("blocked").alias("_listed"), "_host_score").checkpoint()
    by_path = scores(addresses.select("path").distinct(), "path", path_words).checkpoint()
    scored = join_small(join_small(parts, by_host, F.col("host") == F.col("_name")), by_path, F.col("path") == F.col("_path"))
    # sums may differ in their last digits from run to run
    score = F.round(F.lit(prior) + F.coalesce("_host_score", F.lit(0.0)) + F.coalesce("_path_score", F.lit(0.0)), 9)
    found = F.when((F.col("host") != "") & (F.col("_listed") | (score > 0)), "block").otherwise("allow")
    rule, verdict = rule_and_verdict(rules)
    return scored.withColumns({"rule": rule, "verdict": F.coalesce(verdict, found)}).drop("_name", "_listed", "_host_score", "_path", "_path_score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    ensure_checkpoint_dir(spark)
    pages = read_table(spark, folder, "pages")
    costs = word_costs(pages.select(F.regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1).alias("title")), "title").checkpoint()
    return judge(pages.select("page_id", "url"), costs).select("page_id", "host", "path", "rule", "verdict")
