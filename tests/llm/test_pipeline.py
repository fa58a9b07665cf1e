"""The whole pipeline on made-up documents."""

from __future__ import annotations

import os
import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.llm import line_quality, mixing, ngram_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string"


def _prose(rng, n_words=80):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n_words)) + "."


def _documents():
    """Documents by what should become of them: clean text, or None where nothing is kept."""
    rng = random.Random(4)
    texts = [_prose(rng) for _ in range(30)]
    expected = dict(enumerate(texts))
    given = dict(expected)
    given[3] = texts[3] + "\nhome | news | about | more"  # the row of links goes
    for i in range(5):
        given[100 + i] = texts[i].replace(texts[i].split()[0], "other", 1)  # near copies
        given[200 + i] = texts[i]  # exact copies
    given |= {300: None, 301: "", 302: "Too short.", 303: "again and again. " * 60}
    return given, expected


def test_pipeline(spark, workdir):
    given, expected = _documents()
    rows = [(i, text, "en", [None, "a", "b"][i % 3], len(text or ""), f"own {i}") for i, text in given.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{workdir}/documents.parquet")
    got = corpus_pipeline.run(spark, workdir).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    times = Counter(r.doc_id for r in got)
    assert set(times) <= set(expected) and max(times.values()) <= 2
    assert len(got) > len(expected)  # the mix is half as large again as its input
    assert all(list(r.ids) == tokenizer.encode(expected[r.doc_id], add_special_tokens=False).ids for r in got)


def test_pipeline_without_documents(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0


def test_stages_keep_columns_and_clean_documents(spark):
    given, expected = _documents()
    docs = spark.createDataFrame([(i, text, "en", "a", 0, f"own {i}") for i, text in given.items()], SCHEMA)
    clean = line_quality.keep_clean_texts(docs)
    assert clean.dtypes == docs.dtypes
    clean = clean.collect()
    assert {r.doc_id for r in clean} == set(given) - {300, 301, 302, 303}
    assert all(r.quality == f"own {r.doc_id}" for r in clean)
    single = ngram_join.drop_near_copies(spark.createDataFrame(clean, SCHEMA))
    assert single.columns == docs.columns
    assert {r.doc_id: r.text for r in single.collect()} == expected
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns
    assert all(r.text == given[r.doc_id] for r in mixed.collect())
