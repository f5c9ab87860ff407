import random
from collections import defaultdict

from pyspark.sql import functions as F

from stockledger.llm.source_mix import mix_sources, plan_mix, times_taken, word_count


def fair_targets(sizes, weights=(3, 1, 2), share=1.5, passes=2):
    """Share the budget by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda n: (n is None, n))
    weight = {n: weights[at % len(weights)] for at, n in enumerate(names)}
    targets, free = {}, set(names)
    while free:
        left = share * sum(sizes.values()) - sum(targets.values())
        level = left / sum(weight[n] for n in free)
        full = {n for n in free if level * weight[n] > passes * sizes[n]}
        targets |= {n: passes * sizes[n] for n in full} if full else {n: level * weight[n] for n in free}
        free = free - full if full else set()
    return targets


def test_sources_end_near_their_targets(spark):
    random.seed(4)
    sources = ["big"] * 900 + ["a", "b", "c", None] * 60 + ["tiny"]
    rows = [(n, "w " * random.randrange(1, 60), s) for n, s in enumerate(sources)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, cutoffs = plan_mix(documents)
    targets = {r.source: r.target for r in cutoffs.collect()}
    words = defaultdict(int)
    for _, text, source in rows:
        words[source] += text.count("w")
    for source, target in fair_targets(words).items():
        assert abs(targets[source] - target) < 1e-6 * target

    named = cutoffs.withColumnRenamed("source", "s")
    taken = sizes.join(named, F.col("source").eqNullSafe(F.col("s"))).withColumn("times", times_taken(F.col("place")))
    sent = {r.source: r.words for r in taken.groupBy("source").agg(F.sum(F.col("times") * F.col("size")).alias("words")).collect()}
    assert all(abs(sent[s] - targets[s]) <= 120 for s in targets)
    assert taken.where("times not between 0 and 2").count() == 0

    # The mix itself has the same rows, however the input is partitioned.
    mixed = mix_sources(documents.repartition(5))
    assert mixed.select(F.sum(word_count(F.col("text")))).first()[0] == sum(sent.values())
    assert mixed.exceptAll(mix_sources(documents.coalesce(1))).count() == 0


def test_odd_rows(odd_documents):
    mixed = mix_sources(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert mixed.subtract(odd_documents).count() == 0
    assert mix_sources(odd_documents.limit(0)).count() == 0
