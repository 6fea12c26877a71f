"""Text operators against plain versions of what they compute, on small rows with nulls, repeats and odd texts.

All texts, passwords, keys and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import textwrap
import time
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

from kilowatt.llm import byte_bpe, fingerprints, licences, mixing, ngram_join, page_text, quality, secret_scan, token_counts, url_filter
from kilowatt.operators import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def invented(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "to", "Mi", "re", "lüs", "n", "東", "7"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = invented(1, 80).split()
    near = [*base[:40], "changed", *base[41:]]
    return [
        None, "", "  \n\t ", "one", "one two three", " ".join(base), " ".join(base), " ".join(near), "".join(x.upper() if x.isascii() else x for x in " ".join(base)), "x" * 3000, " " * 500 + "end",
        "tabs\tand\x0bmore\n\nlines\r\n", "<s> </s> <0x41> <unk> ▁▁ a▁b", "emoji 🙂🙂 İstanbul Kelvin K ſ", *(invented(k, 60) for k in range(2, 14)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """One row for each text; the last one repeats, one id is null, and a column has the name of a result."""
    rows = [(k, x, "aa" if k % 2 else None, None if k % 5 == 0 else f"s{k % 3}", None, "clash") for k, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None, None, None, None)], DOCS)


@pytest.mark.parametrize("chunk", [1 << 16, 64])
def test_bpe_matches_the_library_and_decodes_to_the_same_bytes(docs, chunk):
    path = byte_bpe.ranks_path()
    encoding = byte_bpe.load(path)
    rows = byte_bpe.decode(byte_bpe.encode(docs, path, chunk_chars=chunk, overlap=24), path).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_bpe_encodes_runs_of_white_space_that_the_library_cannot(spark):
    encoding = byte_bpe.load(byte_bpe.ranks_path())
    text = "a" + " " * 120_000 + "b"
    ids = byte_bpe.encode_text(encoding, text)
    assert encoding.decode(ids) == text and ids[-1] == encoding.encode_ordinary(" b")[-1]


@pytest.mark.parametrize("chunk", [1 << 16, 16])
def test_token_counts_match_the_library(docs, chunk):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in token_counts.count_tokens(docs, MODEL, chunk_chars=chunk).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text


def test_components_reach_the_least_node_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (5, 4)]
    found = {x.node: x.component for x in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100)}


def plain_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in rows:
        words = WORD.findall("".join(x.lower() if x.isascii() else x for x in text or ""))
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    for (a, x), (b, y) in itertools.combinations(sets.items(), 2):
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {key: low if old == high else old for key, old in group.items()}
    return {key: (len(found), group[key]) for key, found in sets.items()}


def test_similar_texts_form_the_groups_of_all_compared_pairs(spark):
    draw, rows = random.Random(3), [(0, None), (1, ""), (2, "a b"), (3, "A  b"), (4, "a b c")]
    for family in range(12):
        base = invented(family, draw.choice([5, 8, 20, 90, 200])).split()
        for _ in range(9):
            words = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 25))):
                words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(words[draw.randint(0, 2) :])))
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found.collect()} == plain_groups(rows)


def test_one_document_of_each_group_stays(docs):
    kept = [x.doc_id for x in ngram_join.one_of_each(docs).collect()]
    assert 5 in kept and not {6, 7, 8} & set(kept)
    assert {0, 1, 2, None} <= set(kept)


def test_one_row_of_each_group_stays_whatever_ids_rows_share(spark):
    base, other, third, fourth, fifth = (invented(k, 60) for k in range(50, 55))
    rows = [(1, base), (1, base), (None, base + " end"), (None, other), (None, other), (None, third), (7, fourth), (7, fifth), (8, fourth + " end"), (None, ""), (None, None)]
    kept = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = [(1, base), (None, other), (None, third), (7, fourth), (7, fifth), (None, ""), (None, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, wanted))


def test_fingerprints_compare_each_document_with_its_edited_text_and_the_next(spark, docs, texts):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {x.doc_id: x for x in fingerprints.edit_likeness(unique, slices=5).collect()}
    assert len(found) == len(texts)
    for key, text in enumerate(texts):
        text, after = text or "", texts[(key + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[key].n_chars == len(text)
    assert found[5].fingerprint == found[6].fingerprint and found[5].near_next == 1.0
    pairs = {(x.leader, x.member) for x in fingerprints.near_duplicates(unique).collect()}
    assert {(5, 6), (5, 7), (5, 8)} <= pairs and all(5 in x for x in pairs)


def test_urls_follow_the_longest_rule_and_then_the_classifier(spark):
    names = ["thegarden", "gardenhouse", "househome", "thehome"]
    urls = [f"http://{x}.example.com/en/{k}" for k, x in enumerate(names * 5)] + [f"https://bestcasino{k}.example.com/en/" for k in range(4)]
    cases = {
        None: ("", "", None, "allow"), "no address": ("", "", None, "allow"), "http://Sub.Example.NET/en/x?q=/de/": ("sub.example.net", "/en/x", "example.net/en/", "allow"),
        "http://other.net/en/": ("other.net", "/en/", "net/", "block"), "http://x.org/fr/1#top": ("x.org", "/fr/1", "org/fr/", "allow"), "http://notnet/": ("notnet", "/", None, "allow"),
        "https://casino.example.com/en/": ("casino.example.com", "/en/", None, "block"),
    }
    pages = spark.createDataFrame([(x,) for x in [*urls, *cases]], "url string")
    costs = url_filter.word_costs(spark.createDataFrame([("The garden house is the best home",)] * 50, "title string"), "title")
    assert url_filter.segment("thegardenhouse", {x.word: x.cost for x in costs.collect()}, 20.0) == ["the", "garden", "house"]
    found = {x.url: (x.host, x.path, x.rule, x.verdict) for x in url_filter.judge(pages, costs).collect()}
    assert {x: found[x] for x in cases} == cases
    assert all(found[x][3] == ("block" if "casino" in x else "allow") for x in urls)


def test_addresses_are_blocked_for_what_goes_with_unwanted_words(spark):
    titles = spark.createDataFrame([("Lucky spin in the garden of our house",)] * 50, "title string")
    urls = [f"http://luckycasino{k}.example.com/spin" for k in range(20)] + [f"http://garden{k}.example.com/house" for k in range(20)]
    cases = {"http://luckygarden.example.com/spin": "block", "http://luckyhouse.example.com/spin": "block", "http://gardenhouse.example.com/house": "allow", "http://house.example.com/": "allow", "http://" + "x" * 5000 + "/": "allow"}
    rows = [(x, "y") for x in [*urls, *cases]]
    for copies in (1, 5):  # a larger table of the same kind leads to the same verdicts
        pages = spark.createDataFrame(rows * copies, "url string, _host string")
        found = url_filter.judge(pages, url_filter.word_costs(titles, "title")).collect()
        assert len(found) == copies * len(rows)
        verdicts = {x.url: x.verdict for x in found}
        assert {x: verdicts[x] for x in cases} == cases


def test_licences_are_found_whatever_their_case_spelling_and_holder(spark):
    known = licences.known_licences(spark)
    mit = known.where("licence = 'MIT' and not is_notice").first().text
    copy = mit.replace("<year> <copyright holders>", "2021 Somebody").replace("sublicense", "sub-licence").upper()
    rows = [(1, copy), (2, copy + " and more"), (3, None), (4, "Text.\nreleased under the MIT licence\nMore."), (4, "other")]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert sorted((x.doc_id, x.licence, tuple(x.notices)) for x in found) == [(1, "MIT", ()), (2, None, ()), (3, None, ()), (4, None, ()), (4, None, ("MIT",))]


def test_licences_are_found_however_they_are_wrapped_and_titled(spark):
    known = licences.known_licences(spark)
    texts = {x.licence: x.text for x in known.where("not is_notice").orderBy(F.length("text")).collect()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "ISC", "LGPL-2.1-only", "MIT", "MPL-2.0"} <= set(texts)
    rows = []
    for name, text in texts.items():
        paragraphs = [x for x in text.split("\n\n") if not (name in {"MIT", "ISC"} and "License" in x[:12])]
        for width in (60, 72, 79):
            # titles and statements of copyright keep lines of their own
            wrapped = "\n\n".join(x if "Copyright (" in x or x is paragraphs[0] else "\n".join(textwrap.wrap(x, width)) for x in paragraphs)
            rows += [(name, wrapped), (name, f"The {name} License\n\n{wrapped}" if name in {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"} else wrapped)]
    rows.append((None, texts["MIT"].replace("without restriction", "with restrictions")))
    found = licences.scan(spark.createDataFrame(rows, "name string, text string"), known).collect()
    assert [(x.name, x.text[:40]) for x in found if x.licence != x.name] == []
    header = [(1, '// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not'), (2, "# SPDX-License-Identifier: ISC")]
    found = licences.scan(spark.createDataFrame(header, "doc_id long, text string"), known).collect()
    assert sorted((x.doc_id, x.notices) for x in found) == [(1, ["Apache-2.0"]), (2, ["ISC"])]


def test_mix_meets_its_targets_again_and_again(spark):
    rows = [(k, f"s{k % 4}" if k % 4 else None, "word " * (1 + k % 7)) for k in range(2000)] + [(-1, "empty", None), (-2, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first, second = (sorted((x.doc_id, x.source or "", x["size"], x.source_size, x.target, x.copies) for x in mixing.mix(docs).collect()) for _ in range(2))
    assert first == second and len(first) == len(rows)
    total = sum(x[2] for x in first)
    targets = {x[1]: (x[3], x[4]) for x in first}
    assert sum(x[1] for x in targets.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in targets.items():
        taken = sum(x[2] * x[5] for x in first if x[1] == source)
        assert target <= 2 * size and abs(taken - target) <= 7
    assert {x[5] for x in first} <= {0, 1, 2}
    assert mixing.mixed(docs).count() == sum(x[5] for x in first)


def test_pages_lose_everything_but_the_article(spark):
    article = "<nav>Menu</nav><article><h1>Title</h1><p>One &amp; <b>two</b><br>three<p>Four<div class='comments'>Nice!</div><script>var x='</p>'</script></article><footer>End</footer>"
    site = [(f"http://a.example/{k}", f"<body><div>All our shops</div><div>Text {k}</div></body>") for k in range(8)]
    rows = [("http://b.example/", article), (None, None), ("x", ""), ("http://b.example/2", "<article><p>cut o"), *site]
    found = {x.url: x.text for x in page_text.extract(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found["http://b.example/"] == "Title\nOne & two three\nFour"
    assert found[None] == found["x"] == "" and found["http://b.example/2"] == "cut o"
    assert [found[x] for x, _ in site] == [f"Text {k}" for k in range(8)]


def test_repeated_blocks_leave_articles_but_repeated_articles_stay(spark):
    offer = "<div class='x1'>Buy our <b>book</b></div>"
    rows = [(f"http://a.example/{k}", f"<main><p>Page {k}</p><article><p>Text {k}</p>{offer}</article>{offer}</main>") for k in range(8)]
    again = [(f"http://a.example/again/{k}", f"<main><p>Copy {k}</p><article><p>Told twice</p><p>and more</p></article></main>") for k in range(9)]
    bare = [("http://a.example/bare", f"<div>No article</div>{offer}"), ("http://b.example/", f"<article>{offer}</article>")]
    found = {x.url: x.text for x in page_text.extract(spark.createDataFrame([*rows, *again, *bare], "url string, html string")).collect()}
    assert [found[x] for x, _ in rows] == [f"Page {k}\nText {k}" for k in range(8)]
    assert [found[x] for x, _ in again] == [f"Copy {k}\nTold twice\nand more" for k in range(9)]
    assert [found[x] for x, _ in bare] == ["No article", "Buy our book"]


def test_wording_that_articles_share_stays(spark):
    shared = "<h2>Ingredients</h2><ul><li>1 egg</li></ul><h2>Method</h2><p>Heat the oven.</p><table><tr><td>Serves 2</td></tr></table>"
    rows = [(f"http://a.example/{k}", f"<article><p>Recipe {k}</p>{shared}<div><p>Buy our book</p></div></article>") for k in range(8)]
    rows += [(f"http://b.example/{k}", f"<body><h2>Method</h2><div>Recipe {k}</div><div>Buy our book</div></body>") for k in range(8)]
    found = {x.url: x.text for x in page_text.extract(spark.createDataFrame(rows, "url string, html string")).collect()}
    for k in range(8):
        assert found[f"http://a.example/{k}"] == f"Recipe {k}\nIngredients\n1 egg\nMethod\nHeat the oven.\nServes 2"
        assert found[f"http://b.example/{k}"] == f"Method\nRecipe {k}"


@pytest.mark.parametrize("part", ["<a ", '<a ="', "</script", "<!--", "</b>", "<b>", "<span class=ad><p></p>"])
def test_long_pages_of_broken_tags_take_time_in_proportion(part):
    def seconds(copies: int) -> float:
        start = time.process_time()
        page_text.main_text("<div>" * 5000 + "<script>" * (part == "</script") + part * copies + "'")
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 10


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<article><a class="share">Share</a><p>One</p><p>Two</p></article>', "One\nTwo"),
        ('<article><p>One <span class="comments-link"><span>3</span> notes</span> more</p><p>Two</p></article>', "One more\nTwo"),
        ('<article><p><span class="share">Share<p>One</article>', "One"),
        ('<nav>Menu</nav><div class="layout has-sidebar"><article><p>One</p></article><div class="sidebar">Shops</div></div>', "One"),
        ('<body><nav>Menu</nav><div class="elementor-widget-text-editor">One long text</div><div class="footer-links">Us</div></body>', "One long text"),
        ('<body><div class="x-widget">One text</div><div class="x-widget">Two text</div><div class="x-widget">Three text</div></body>', "One text\nTwo text\nThree text"),
        ('<main><article><p>One long text of its own</p></article><div class="related-posts"><article>Teaser</article></div></main>', "One long text of its own"),
        ('<div>The text of this page</div><div class="related-posts"><article>Teaser</article></div>', "The text of this page\nTeaser"),
        ("<div>" * 3000 + "Deep", "Deep"),
    ],
)
def test_names_of_elements_never_cost_a_page_its_article(page, text):
    assert page_text.main_text(page) == text


def test_quality_counts_and_verdicts(spark, docs):
    good = [(k, invented(1000 + k, 120), "aa") for k in range(60)]
    noisy = [(100, " ".join(f"{x}###$$$" for x in invented(5, 400).split()), "aa"), (101, "again and again " * 30, "aa"), (102, None, None), (103, "", "aa")]
    measured = quality.measure(spark.createDataFrame([*good, *noisy], "doc_id long, text string, lang string"), MODEL)
    rows = {x.doc_id: x for x in quality.judge(measured, quality.usual_bands(measured)).collect()}
    assert all(rows[k].kept for k, *_ in good)
    assert not any(rows[k].kept for k, *_ in noisy) and not rows[100].base_failed
    assert rows[101].facts.n_repeat_words == 90 and rows[102].facts.n_words == 0
    assert [x.facts.n_words for x in quality.measure(docs, MODEL).where("doc_id = 4").collect()] == [3]


def test_quality_bands_follow_texts_of_like_length(spark):
    """Made-up measures: short texts vary more than long ones, and symbols after words cost tokens."""
    def row(key, words, chars):
        return key, "aa", (words, 5 * words, 0, 0, 0, chars, 0.01, 0.7)

    usual = [row(k, words, 2.66 + spread * (k % 100 - 50) / 100) for words, spread in ((130, 0.16), (1500, 0.05)) for k in range(100)]
    clean = [row(1000, 130, 2.45), row(1001, 1500, 2.5), row(1002, 140, 2.75)]
    junk = [row(2000, 130, 2.28), row(2001, 1500, 2.29)]
    schema = f"doc_id long, lang string, facts struct<{quality.FACTS}>"
    bands = quality.usual_bands(spark.createDataFrame(usual, schema))
    kept = quality.judge(spark.createDataFrame([*clean, *junk], schema), bands).where("kept").collect()
    assert {x.doc_id for x in kept} == {1000, 1001, 1002}


def test_secrets_are_found_and_masked(spark):
    body = "Zy" * 15
    good = "ghp_" + body + secret_scan.base62(zlib.crc32(body.encode()))
    text = f'İ x API_key = "abcdef" secret=ab AKIA{"Q" * 16} {"0f" * 12} {good} ghp_{body}000000 password: hunter22'
    found = [(secret_scan.KINDS[kind], text[start:end]) for start, kind, end in secret_scan.find_secrets(text)]
    assert found == [("assign", 'API_key = "abcdef'), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12), ("checksummed", good), ("assign", "password: hunter22")]
    docs = spark.createDataFrame([(text,), (None,), ("",), ("token of thanks",)], "text string")
    assert [len(x.secrets) for x in secret_scan.scan(docs).collect()] == [5, 0, 0, 0]
    clean = [x.text for x in secret_scan.redact(docs).collect()]
    assert "hunter22" not in clean[0] and clean[1:] == [None, "", "token of thanks"]


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        byte_bpe.encode(docs, byte_bpe.ranks_path()), token_counts.count_tokens(docs, MODEL), ngram_join.near_duplicate_groups(docs), fingerprints.edit_likeness(docs), mixing.mix(docs),
        quality.keep_good(docs), secret_scan.scan(docs), page_text.extract(pages), licences.scan(docs, licences.known_licences(spark)), url_filter.judge(pages, url_filter.word_costs(pages, "html")),
    ]
    assert [x.count() for x in results] == [0] * len(results)
