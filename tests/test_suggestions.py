"""SKU suggestions: held-out accuracy, abstaining, and a hand-worked case."""

import math
from collections import Counter

from pyspark.sql import functions as F

from stockledger.plans import suggestions
from stockledger.plans.inputs import Inputs
from stockledger.plans.suggestions import classify, described, held_out_suggestions, mapped_items, missing_sku_suggestions, trusted_confidence
from tests.conftest import data_dir


def test_held_out_items_beat_the_commonest_sku(spark):
    known, _ = mapped_items(Inputs(spark, data_dir("sf0.01")))
    tested = held_out_suggestions(known).cache()
    total = tested.agg(F.sum("n")).first()[0]
    commonest = tested.groupBy("internal_sku").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0]
    right = tested.where("suggested_sku = internal_sku").agg(F.sum("n")).first()[0]
    assert right > 0.7 * total > 2 * commonest
    enough = trusted_confidence(tested)
    sure = tested.where(F.col("confidence") >= enough)
    assert sure.where("suggested_sku = internal_sku").agg(F.sum("n")).first()[0] >= 0.9 * sure.agg(F.sum("n")).first()[0]


def test_words_decide_and_the_stage_breaks_ties(spark):
    # Made-up stock: one product in two stages, and another one.
    rows = [("Red Fern oil", "bulk", 1)] * 5 + [("red fern OIL", "labelled", 2)] * 5 + [("Blue Fern oil", "bulk", 3)] * 5
    items = described(spark.createDataFrame([(*row, "ml") for row in rows], "product_description string, stage string, internal_sku long, unit string"))
    examples = items.groupBy("words", "marks", "internal_sku").count().withColumnRenamed("count", "n")
    asked = [("oil of red fern", "Labelled", "ml"), ("BLUE fern", "bulk", None), ("green tea", "bulk", "ml"), (None, "bulk", "ml")]
    texts = described(spark.createDataFrame(asked, "product_description string, stage string, unit string"))
    found = texts.join(classify(texts.select("words", "marks").distinct(), examples), ["words", "marks"], "left")
    assert {row["product_description"]: row["suggested_sku"] for row in found.collect()} == {"oil of red fern": 2, "BLUE fern": 3, "green tea": None, None: None}


def test_every_unmapped_record_comes_back_once(spark):
    for folder in ("sf0.01", "odd"):
        found = missing_sku_suggestions(spark, data_dir(folder)).cache()
        _, unknown = mapped_items(Inputs(spark, data_dir(folder)))
        assert found.count() == unknown.count() > 0
        assert found.where("suggested_sku IS NOT NULL").count() > 0


def test_texts_and_skus_that_meet_in_several_blocks(spark, monkeypatch):
    # Made-up stock of 40 SKUs that all share one word, and texts that no other word tells apart from them.
    rows = [(["oil", f"w{sku % 7}", f"v{sku % 3}"], ["stage: bulk"], sku, 1 + sku % 4) for sku in range(1, 41)]
    examples = spark.createDataFrame(rows, "words array<string>, marks array<string>, internal_sku long, n long")
    asked = [(["oil", f"w{k}", "new"] if k < 7 else ["oil", f"x{k}"], ["stage: bulk"]) for k in range(12)]
    texts = spark.createDataFrame(asked, "words array<string>, marks array<string>")
    expected, skus = {}, Counter(word for words, *_ in rows for word in words)
    for words, marks in asked:
        rarest = min((word for word in words if word in skus), key=lambda word: (skus[word], word))
        scores = {}
        for known, known_marks, sku, n in rows:
            if rarest in known:
                seen = [n if feature in known + known_marks else 0 for feature in words + marks]
                scores[sku] = math.log(n) + sum(math.log((times + suggestions.UNSEEN) / (n + 2 * suggestions.UNSEEN)) for times in seen)
        best = max(scores.values())
        first = min(sku for sku, score in scores.items() if score > best - 1e-9)
        expected[tuple(words)] = (first, round(1 / sum(math.exp(score - best) for score in scores.values()), 6))
    monkeypatch.setattr(suggestions, "BLOCK", 5)
    found = classify(texts, examples).collect()
    assert len(found) == len(asked)
    assert {tuple(row["words"]): (row["suggested_sku"], round(row["confidence"], 6)) for row in found} == expected
