import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stockledger.llm import passage_repeats
from stockledger.llm.passage_repeats import SIMILARITY, find_repeats, paragraphs_of, read_texts, similar_paragraphs, similarity, without_spans
from stockledger.operators.graph import connected_components

random.seed(6)
WORDS = ["".join(random.choices("abcdefgh", k=5)) for _ in range(3000)]


def prose(length):
    return " ".join(random.choices(WORDS, k=length))


def test_shared_passages_and_near_copies_are_found_and_others_left_alone(spark):
    passage, paragraph, short = prose(51), prose(140), prose(30)

    def near():
        words = paragraph.split()
        words[random.randrange(140)] = random.choice(WORDS)
        return " ".join(words)

    inside = [(100 + n, f"{prose(random.randrange(60))} {passage} {prose(random.randrange(60))}") for n in range(8)]
    copies = [(200 + n, f"{prose(60)}\n{near()}\n{prose(20)}") for n in range(30)]
    clean = [(n, prose(120)) for n in range(30)] + [(300 + n, f"{prose(30)} {short} {prose(30)}") for n in range(4)]
    rows = [*inside, *copies, *clean, inside[0]]
    found = {r.doc_id: r for r in find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {key: r.class_id for key, r in found.items()} == {key: key // 100 * 100 for key, _ in inside + copies}
    assert found[100].spans == [] and found[100].kept_in == []
    for key, text in inside[1:]:
        spans = [(s.start, s.stop) for s in found[key].spans]
        assert sum(stop - start for start, stop in spans) >= 35
        # What is cut stands in the document that keeps it.
        assert all(" ".join(text.split()[a:b]) in inside[0][1] for a, b in spans)
    for key, text in copies[1:]:
        assert any(r.stop - r.start == 140 for r in found[key].spans)


def test_near_copies_are_found_when_wrapped(spark):
    def wrapped(words, width):
        return "\n".join(" ".join(words[at : at + width]) for at in range(0, len(words), width))

    original = prose(100).split()
    # No 35 words in a row are left, but the copy is similar enough.
    copy = [f"new{n}" if n in (33, 66) else word for n, word in enumerate(original)]
    rows = [(1, f"{prose(9)}\n\n{wrapped(original, 11)}"), (2, f"{wrapped(copy, 8)}\n \n{prose(20)}"), (3, " ".join(copy)), (4, wrapped(prose(90).split(), 9))]
    found = {r.doc_id: r for r in find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {key: (r.class_id, [tuple(s) for s in r.spans]) for key, r in found.items()} == {1: (1, []), 2: (1, [(0, 100)]), 3: (1, [(0, 100)])}


def test_passages_inside_lines_are_removed_to_their_ends(spark):
    passages = [prose(length) for length in (51, 60, 75, 140)]
    rows = [
        (10 * n + copy, " ".join([f"a{n}x{copy}x{w}" for w in range(7 * copy)] + [passage] + [f"b{n}x{copy}x{w}" for w in range(40 - 9 * copy)]))
        for n, passage in enumerate(passages)
        for copy in range(4)
    ]
    found = {r.doc_id: r for r in find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for n, passage in enumerate(passages):
        assert [[tuple(s) for s in found[10 * n + copy].spans] for copy in range(4)] == [
            [], *([(7 * copy, 7 * copy + len(passage.split()))] for copy in (1, 2, 3))
        ]


def components(n, links):
    """The smallest number that each of ``n`` numbers is linked with."""
    least = list(range(n))
    for a, b in links:
        low, high = sorted((least[a], least[b]))
        least = [low if other == high else other for other in least]
    return least


def test_no_link_is_lost_among_many_similar_paragraphs(spark):
    texts = []
    for _ in range(12):
        original = prose(60).split()
        texts.append(" ".join(original))
        for copy in range(40):
            # One changed word in the middle: similar to the original, rarely to another copy. Every eighth copy has two.
            places = random.sample(range(8, 52), 1 + (copy % 8 == 0))
            texts.append(" ".join(random.choice(WORDS) if at in places else word for at, word in enumerate(original)))
    random.shuffle(texts)
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if similarity(texts[a], texts[b]) >= SIMILARITY]
    expected = components(len(texts), links)
    found = {r.doc_id: r.class_id for r in find_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    # Exact blocks may connect more, never less.
    assert all(found.get(a) is not None and found[a] == found[b] for a, b in links)
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    near = {r.node: r.component for r in connected_components(similar_keys(rows), "a", "b").collect()}
    assert [near.get(n, n) for n in range(len(texts))] == expected


def test_long_paragraphs_that_are_not_similar_enough_are_ruled_out_without_their_texts(spark):
    texts, expected = [], set()
    for n in range(40):
        original = prose(400).split()
        # With 13 new words of 400 a pair is not similar enough, with 6 it is.
        n_changed = 13 if n % 2 else 6
        changed = [f"new{n}x{at}" if at % 30 == 15 and at // 30 < n_changed else word for at, word in enumerate(original)]
        texts += [" ".join(original), " ".join(changed)]
        if similarity(*texts[-2:]) >= SIMILARITY:
            expected.add((2 * n, 2 * n + 1))
    assert len(expected) == 20
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    lines = paragraphs_of(read_texts(rows))
    keys = {r.hash: r.key for r in lines.collect()}
    measured = passage_repeats._paragraph_texts(rows, lines, lines.select("hash").distinct())
    no_groups = spark.createDataFrame([], "node long, component long")
    pairs = passage_repeats._pairs_between_groups(measured, passage_repeats._rare_shingles(measured), no_groups)
    assert {tuple(sorted((keys[r.a], keys[r.b]))) for r in pairs.collect()} == expected
    every = spark.createDataFrame([(a, b) for a, b in combinations(keys, 2)], "a long, b long")
    assert {tuple(sorted((keys[r.a], keys[r.b]))) for r in passage_repeats._likely(every, measured).collect()} == expected


def test_texts_read_together_have_the_units_of_each_alone(monkeypatch):
    texts = [prose(length) + "\n" + prose(60) for length in (0, 5, 51, 300, 20)] + [None, "", "a b", prose(49), prose(50)]
    keys = pa.array(range(len(texts)))
    together = passage_repeats.units_of(keys, pa.array(texts), passage_repeats.WordHashes())
    monkeypatch.setattr(passage_repeats, "WORDS_AT_ONCE", 0)
    assert together.equals(passage_repeats.units_of(keys, pa.array(texts), passage_repeats.WordHashes()))
    # The first place of the smallest hash, also where it repeats.
    hashes = np.array(random.choices(range(9), k=200), dtype=np.uint64)
    windows = [hashes[at : at + passage_repeats.WINDOW].argmin() + at for at in range(len(hashes) - passage_repeats.WINDOW + 1)]
    assert passage_repeats.least_places(hashes).tolist() == windows


def similar_keys(rows):
    """Similar paragraphs of one-line texts as pairs of keys."""
    lines = paragraphs_of(read_texts(rows))
    pairs, keys = similar_paragraphs(rows, lines), lines.select("hash", "key")
    left = pairs.join(keys.toDF("a", "left"), "a")
    return left.join(keys.toDF("b", "right"), "b").select(F.col("left").alias("a"), F.col("right").alias("b"))


def test_similarity_is_that_of_shingle_sets():
    words = [str(n) for n in range(40)]
    assert similarity(" ".join(words), " ".join(words)) == 1
    assert similarity(" ".join(words), " ".join(words[:-2])) == 34 / 36 > SIMILARITY
    assert similarity("a b", "") == 0


def test_removing_words_keeps_the_other_lines():
    assert without_spans("a b\nc  d\n\ne", [(1, 3)]) == "a\nd\n\ne"
    assert without_spans("a b\nc", [(0, 2)]) == "c"


def test_odd_rows(odd_documents):
    assert find_repeats(odd_documents).count() == 0
    assert find_repeats(odd_documents.limit(0)).count() == 0


def test_only_keys_are_broadcast_to_the_texts(spark):
    named = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "key long, text string")
    places = spark.createDataFrame([(1, [4, 5]), (3, [6])], "key long, places array<int>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = passage_repeats._with_texts(named, places)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(found.select("text", "places").collect()) == [("one", [4, 5]), ("three", [6])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 1 and "LeftSemi" in plan and "SortMergeJoin" in plan
