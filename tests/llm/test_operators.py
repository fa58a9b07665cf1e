"""The operators against brute force, a library or an exact round trip, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from tokenizers import Tokenizer

from orderlake.llm import (
    bpe_automaton, embedding_groups, hidden_markov, licence_scan, line_quality, mixing, ngram_join, sharding,
    token_counts, url_filter,
)
from pyspark.sql import functions as F

ODD = [None, "", " \n\t", "One", "one", "a<|endoftext|> b", "  two  blanks \n\n", "é漢字 “x” 12's", "long " * 3000]


def _texts():
    """Made-up texts with near copies, repeats and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeou") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    out = list(ODD)
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 4)):
            out.append(" ".join(w if rng.random() > 0.01 else rng.choice(words) for w in base))
    return [*out, *out[-5:]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string").cache()


@pytest.mark.parametrize(("n", "percent"), [(5, 80), (4, 85), (3, 60)])
def test_similarity_groups_equal_brute_force(docs, n, percent):
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = [(r.doc_id, grams(r.text)) for r in docs.orderBy("doc_id").collect()]
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_groups(docs, n=n, percent=percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets}
    assert len(set(group.values())) < len(group) - 20


def test_model_beats_word_shares_on_held_out_texts(spark, data_dir):
    scored = hidden_markov.score_documents(spark, os.path.join(data_dir, "sf0.01")).where("held_out")
    row = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert row[0] > 0.95 * row[1]


def test_model_scores_odd_rows(docs):
    rows = hidden_markov.score_texts(docs, F.col("doc_id") % 5 == 0, vocabulary=50, states=2).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.base_score < 0 and r.n_tokens >= 1 for r in rows)


def test_model_learns_words_beyond_the_most_frequent(spark):
    # Made-up texts in two languages; only the ten most frequent words are outside the join.
    rng = random.Random(5)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(40)}" for _ in range(30))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")

    def total(vocabulary):
        scored = hidden_markov.score_texts(docs, F.col("doc_id") % 7 == 0, vocabulary=vocabulary, states=2, rounds=6)
        return scored.where("held_out").agg(F.sum("score")).first()[0]

    assert total(10) == pytest.approx(total(1000), rel=0.01)


def test_words_travel_with_counts_instead_of_probabilities(spark, monkeypatch):
    # Made-up texts; only the two most frequent words are outside the join.
    shipped, add = [], hidden_markov._with_counts
    monkeypatch.setattr(hidden_markov, "_with_counts", lambda *args: shipped.append(args[2]) or add(*args))
    docs = spark.createDataFrame([(i, f"a b c{i % 3} d") for i in range(60)], "doc_id int, text string")
    for rounds in (0, 2):
        rows = hidden_markov.score_texts(docs, F.lit(False), vocabulary=2, states=2, rounds=rounds).collect()
        assert len(rows) == 60 and all(-20 < r.score < 0 for r in rows)
        counts = shipped[-1].collect()
        assert sorted(round(r.s0 + r.s1) for r in counts) == [20, 20, 20, 60]
        assert all((r.s0 * hidden_markov.COUNT_PARTS).is_integer() for r in counts)


def test_encoding_and_counts_equal_the_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    decoded = bpe_automaton.decode_texts(bpe_automaton.encode_texts(docs)).collect()
    assert {r.doc_id: r.ids for r in decoded} == want
    assert {r.doc_id: r.text for r in decoded} == {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()} == \
        {i: len(ids) for i, ids in want.items()}


def test_counts_of_odd_white_space_equal_the_library(spark):
    rng = random.Random(8)
    signs = [" ", "  ", "\n", "\n    ", "\t", "\u00a0", "\u3000", "'s", "'", "word", "Don't", "12", "é", "\U0001f600", "<|endoftext|>", "--"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(3_000)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: r.n_tokens for r in got} == \
        {i: len(library.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_long_words_are_encoded_in_linear_time(spark):
    # A made-up data string without any blank.
    rng = random.Random(6)
    text = "x " + "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(1_000_000))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = time.monotonic()
    row = bpe_automaton.encode_texts(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert time.monotonic() - start < 60
    assert row.ids == library.encode(text, add_special_tokens=False).ids


def test_addresses(spark):
    urls = [None, "no scheme", "http://A.org/fr/x?casino", "http://free-bets.org/", "http://freedom.org/casinova",
            "https://casino.org/a", "http://x.example.net/en/1", "http://x.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == [(None, "allow"), (None, "allow"), ("org/fr/", "allow"), (None, "block"), (None, "allow"),
                   (None, "block"), ("example.net/en/", "allow"), ("net/", "block")]


def test_addresses_are_searched_whole(spark):
    urls = ["http://a.org/search?q=casino+porn", "http://a.org/?q=big%20porn", "http://a.org/#free-bets", "a.org/casino",
            "http://free.org/1?page=2&ref=x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = [r.verdict for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == ["block", "block", "block", "block", "allow"]


def test_everyday_words_do_not_block(spark):
    # Made-up addresses.
    urls = {"https://example.org/free-download": "allow", "https://farm.org/tracking/": "allow",
            "http://free-bets.org/": "block", "http://a.org/ads/track?x": "block", "http://a.org/poker": "allow",
            "http://a.org/free-free/free/free": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [r.verdict for r in got] == list(urls.values())


def test_terms_of_a_table(spark):
    table = spark.createDataFrame([("Mud", 2), ("mud", 1), ("rain", 1), (None, 9), ("", 9), ("sun", None)],
                                  "term string, weight int")
    terms = url_filter.read_terms(table)
    assert terms == {"mud": 2, "rain": 1}
    pages = spark.createDataFrame([(1, "http://a.org/mud-rain"), (2, "http://a.org/mud")], "page_id int, url string")
    got = url_filter.judge_urls(pages, terms=terms, limit=3).orderBy("page_id").collect()
    assert [(r.verdict, r.strict_hits, r.soft_hits, r.weight) for r in got] == [("block", 0, 2, 3), ("allow", 0, 1, 2)]
    assert {r.verdict for r in url_filter.judge_urls(pages, terms={}).collect()} == {"allow"}
    with pytest.raises(ValueError, match="more than 1 terms"):
        url_filter.read_terms(table, most=1)


def test_quality_rules(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    menu = " | ".join(f"link{i}" for i in range(80))
    texts = [None, "short.", prose, prose + "\nhome | news | about | more", prose + "\n" + menu, "again and again. " * 30]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.quality.kept for r in line_quality.judge_texts(rows).orderBy("doc_id").collect()] == \
        [False, False, True, True, False, False]
    assert [r.text for r in line_quality.keep_clean_texts(rows).collect()] == [prose, prose]


def test_quality_figures_equal_brute_force(spark):
    rng = random.Random(5)
    lines = ["", " \t", "one two three", "one two three one two three", "é| <b> $5", "\u00a0x", "a b a b a b", "#" * 9]
    texts = [None, *["\n".join(rng.choice([*lines, *[" ".join(f"w{rng.randrange(300)}" for _ in range(12))] * 9])
                                for _ in range(rng.randint(1, 20))) for _ in range(300)]]
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
        filled = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                   len(filled) - len(set(filled)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    judged = line_quality.judge_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r.quality[f] for f in fields) for r in judged.collect()} == want
    assert len({row[-1] for row in want.values()}) == 2


def test_shards_are_exact_and_repeatable(docs):
    first = {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs).collect()}
    assert first == {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs.repartition(5)).collect()}
    slots = [sorted(slot for shard, slot in first.values() if shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.mark.parametrize("share", [0.5, 1.5, 1.9])
def test_targets_equal_repeated_sharing(spark, share):
    sizes = {"a": 500, "b": 40, "c": 3000, "Z": 900, "é": 10, None: 700}
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = dict(zip(order, (3, 1, 2) * 2))
    want, left = {}, share * sum(sizes.values())
    while True:  # sources above their limit stay at it, and the others share the rest again
        still = [s for s in order if s not in want]
        level = left / sum(weights[s] for s in still)
        above = [s for s in still if level * weights[s] > 2 * sizes[s]]
        if not above:
            want |= {s: level * weights[s] for s in still}
            break
        want |= {s: 2 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows, (3, 1, 2), share, 2).collect()}
    assert got == pytest.approx(want)


def test_mix_meets_its_targets(docs):
    sized = docs.withColumn("size", mixing.text_words("text"))
    rows = mixing.mix_sources(sized).collect()
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= max(r["size"] for r in own)
        assert all(len(r.shards) == r.copies <= 2 for r in own)


def test_licences(spark):
    texts = [None, "Prose.\nReleased under the MIT License.", "licensed under cc-by 4.0", "We license cars."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.licence for r in licence_scan.scan_licences(rows).orderBy("doc_id").collect()] == \
        [None, "MIT", "CC-BY-4.0", None]


def test_licences_behind_copyright_notices(spark):
    texts = ["Copyright 2024 Example. All rights reserved.", "(c) 2024 Example. Licensed under CC BY 4.0."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.licence for r in licence_scan.scan_licences(rows).orderBy("doc_id").collect()] == \
        ["proprietary", "CC-BY-4.0"]


def test_licences_inside_longer_texts(spark):
    mit = licence_scan.TEMPLATES["MIT"][-1].replace("conditions: The", "conditions:\n\nThe") \
        .replace("Software. THE", "Software.\n\nTHE")
    prose = " ".join(f"word{i}" for i in range(500))
    texts = ["This page is released under the MIT License.", f"{prose}\n\n{mit}\n\n{prose}", prose,
             "Note: this work is licensed under the GNU General Public License, version 3. All rights reserved."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.licences for r in licence_scan.scan_licences(rows).orderBy("doc_id").collect()] == \
        [["MIT"], ["MIT"], [], ["GPL-3.0", "proprietary"]]


def test_licences_that_differ_by_a_word(spark):
    # Made-up notices; the last three are licences without a template, or mere mentions.
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published " \
          "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd = licence_scan.TEMPLATES["BSD-3-Clause"][2]
    expected = {
        "This program is free software: " + gnu.format("", 3): ["GPL-3.0"],
        "This program is free software: " + gnu.format("Affero", 3): ["AGPL-3.0"],
        "This library is free software; " + gnu.format("Lesser", "2.1"): ["LGPL-2.1"],
        "This library is free software; " + gnu.format("Lesser", 3): ["LGPL-3.0"],
        bsd.replace(". Redis", ".\n\n2. Redis").replace(". Neither", ".\n\n3. Neither"): ["BSD-3-Clause"],
        licence_scan.TEMPLATES["BSD-2-Clause"][1]: ["BSD-2-Clause"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free.": ["Unlicense"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0"],
        "This program is free software: " + gnu.format("Affero", 1): [],
        "This work is licensed under a Creative Commons Attribution 2.5 International License.": [],
        "# SPDX-License-Identifier: Zlib": [],
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id int, text string")
    assert [r.licences for r in licence_scan.scan_licences(rows).orderBy("doc_id").collect()] == list(expected.values())


def test_embedding_groups(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [0.0, 0.0], 1), (4, None, 1), (5, [1.0, None], 1),
            (6, [1.0, 0.0], None), (7, [1.0, 0.0], 1), (8, [1.0, 0.0], 2)]
    got = embedding_groups.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {
        1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (2, 1), 8: (0, 8)}


def test_embedding_groups_in_cells_equal_brute_force(spark):
    # Made-up vectors of two lengths around a few directions.
    rng = random.Random(12)
    centres = [[rng.gauss(0, 1) for _ in range(6 - i % 2)] for i in range(10)]
    rows = [(i, [x + rng.gauss(0, 0.12) for x in centres[i % 10]], i % 3) for i in range(400)]
    unit = {i: [x / sum(y * y for y in v) ** 0.5 for x in v] for i, v, _ in rows}
    links = {i: {j for j, w, other in rows if i != j and label == other and len(v) == len(w)
                 and sum(x * y for x, y in zip(unit[i], unit[j])) >= 0.98} for i, v, label in rows}
    group = {i: i for i in links}
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_groups.vector_groups(table, vectors_per_cell=40).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (len(links[i]), group[i]) for i in links}
    assert 300 < sum(map(len, links.values())) < 10_000


def test_columns_with_the_same_names_as_inner_ones(docs):
    clashing = docs.select("doc_id", "text", *[F.lit("own").alias(name) for name in ("ends", "count", "ids", "quality")])
    assert {r.ends for r in sharding.assign_shards(clashing).collect()} == {"own"}
    encoded = bpe_automaton.encode_texts(clashing).withColumn("text", F.lit("old"))
    assert bpe_automaton.decode_texts(encoded).where("text = 'old'").count() == 0


@pytest.mark.parametrize("run", [
    ngram_join.ngram_groups, token_counts.count_tokens, bpe_automaton.encode_texts, sharding.assign_shards,
    line_quality.judge_texts, licence_scan.scan_licences, mixing.mixed_texts,
    lambda docs: hidden_markov.score_texts(docs, F.lit(False)),
])
def test_empty_tables(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_empty_tables_of_other_columns(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_groups.vector_groups(vectors).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
