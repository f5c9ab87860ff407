"""Phrase mining against plain counting of all word runs."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockledger.llm import phrase_mining
from stockledger.llm.phrase_mining import document_phrases, mine_phrases
from tests.conftest import data_dir

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted(rows, min_count, percent=100, best=2000, max_words=5):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            for size in range(1, max_words + 1):
                found.update(tuple(run[i : i + size]) for i in range(len(run) - size + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in often.items():
            for size in range(2, len(p)):
                covered |= {q for i in range(len(p) - size + 1) if 100 * a >= percent * found[q := p[i : i + size]]}
        scored = []
        for p, a in often.items():
            if p not in covered:
                cuts = [(1000 * a * words[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_texts(rng, rows):
    stock = ["the", "old", "Mill", "by", "river", "café", "中文", "x" * 40, "𝒳", "it's", "#1", "end"]
    fixed = ["once upon a time there", "by the old mill", "river café"]
    joins = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "; ", "\xa0"]
    for _ in range(rows):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(stock) for _ in range(rng.randint(0, 40))]
        yield rng.choice(["en", "en", "en", "de", None, "und", ""]), "".join(part + rng.choice(joins) for part in parts)


@pytest.mark.parametrize("shards", [1, 7])
@pytest.mark.parametrize("percent", [100, 60])
def test_equals_plain_counting(spark, shards, percent):
    rows = [*made_up_texts(random.Random(5), 300), ("en", None), ("en", ""), ("en", " .\n"), ("de", "word " * 3000)]
    table = spark.createDataFrame(rows, "lang string, text string").repartition(shards)
    found = mine_phrases(table, min_count=8, covered_percent=percent, best=50)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == counted(rows, 8, percent, 50)


def test_odd_rows_and_no_rows(spark, odd_documents):
    held = odd_documents.selectExpr("text", "'a' AS lang", "1 AS codes", "3 AS words", "4 AS a", "5 AS n")
    rows = [("a", row["text"]) for row in held.collect()]
    assert sorted(map(tuple, mine_phrases(held, min_count=2).collect())) == counted(rows, 2)
    assert mine_phrases(held.limit(0)).count() == 0


def test_document_job_equals_plain_counting(spark):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    expected = counted([tuple(row) for row in table.select("lang", "text").collect()], 100)
    assert sorted(map(tuple, document_phrases(spark, data_dir("sf0.001")).collect())) == expected


def test_long_shards_are_stored_in_small_rows(spark, monkeypatch):
    rng = random.Random(5)
    rows = [("en", " ".join(rng.choices("abcdefghij", k=3000))) for _ in range(3)]
    widest, kept = [], phrase_mining.materialize

    def seen(df):
        stored = kept(df)
        lists = [name for name, kind in stored.dtypes if kind.startswith("array") and "shard" in stored.columns]
        widest.extend(stored.agg(*[F.max(F.size(name)) for name in lists]).first() if lists else [])
        return stored

    monkeypatch.setattr(phrase_mining, "materialize", seen)
    got = mine_phrases(spark.createDataFrame(rows, "lang string, text string"), min_count=20)
    assert [tuple(row) for row in got.select(COLUMNS).orderBy("lang", "rank").collect()] == counted(rows, 20)
    assert max(widest) <= 256


def test_text_is_stored_once_whatever_the_number_of_frequent_phrases(spark, monkeypatch):
    rng = random.Random(7)
    rows = [("en", " ".join(rng.choices("abcd", k=2000))) for _ in range(4)]
    stored, kept = [], phrase_mining.materialize

    def seen(df):
        stored.append(kept(df))
        return stored[-1]

    monkeypatch.setattr(phrase_mining, "materialize", seen)
    table = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert sorted(map(tuple, mine_phrases(table, min_count=5).collect())) == counted(rows, 5)
    # The text and the places of its words; nothing for each length of phrase.
    assert sum("shard" in df.columns for df in stored) == 2


@pytest.mark.parametrize("words", ["a", "ab", "aaaaaaaaab"])
def test_runs_of_very_common_words_are_counted_in_several_parts(spark, words):
    rng = random.Random(8)
    joins = [" "] * 9 + [". "]
    rows = [("en", "".join(rng.choice(words) + rng.choice(joins) for _ in range(700))) for _ in range(5)]
    table = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert sorted(map(tuple, mine_phrases(table, min_count=30).collect())) == counted(rows, 30)
