import math
import re
from collections import Counter

from pyspark.sql import functions as F

from stockledger.llm.lattice_score import PieceModel, in_held_out_seventh, score_texts

TEXTS = ["the cat sat on the mat", "a cat and a hat", "The end", "été là", "unseen wörds 中", "the the the cat", "on and on"]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_words_sum_over_all_segmentations():
    pieces = {f"<0x{n:02X}>": -9.0 for n in range(256)} | {"▁": -2.0, "a": -3.0, "b": -3.5, "ab": -4.0, "▁a": -2.5, "▁ab": -5.0}
    model = PieceModel(pieces, -1.0)

    def total(text):
        if not text:
            return 1.0
        ways = [math.exp(pieces[text[:n]]) * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces]
        if text[0] not in pieces:
            ways.append(math.exp(-9.0 * len(text[0].encode())) * total(text[1:]))
        return sum(ways)

    for word in ("a", "ab", "abab", "é", "aébab"):
        assert math.isclose(model.word(word.encode()), math.log(total("▁" + word)))


def test_counts_and_base_score(spark):
    rows = [(n, t, n == 4) for n, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, out boolean")
    tokens = {n: [*re.findall(r"[^ \t-\r]+", lower(t)), None] for n, t, _ in rows}
    seen = Counter(w for n, t, out in rows if not out for w in tokens[n])
    total, distinct = sum(seen.values()), len(seen)
    # With few words broadcast, the others take the way through the join.
    for frequent in (3, 1000):
        scored = score_texts(documents, F.col("out"), frequent_words=frequent).collect()
        for row in scored:
            base = sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens[row.doc_id])
            assert math.isclose(row.base_score, base) and row.train_tokens == total
            assert row.n_tokens == len(tokens[row.doc_id])
            assert row.n_known == sum(seen[w] > 0 for w in tokens[row.doc_id])
            assert row.score < 0
    few = {r.doc_id: r.score for r in score_texts(documents, F.col("out"), frequent_words=3).collect()}
    assert all(math.isclose(few[r.doc_id], r.score) for r in scored)
    # Words like the training texts are likelier than others of the same length.
    assert few[6] > few[4]


def test_odd_rows(odd_documents):
    scored = score_texts(odd_documents, in_held_out_seventh(F.col("doc_id"))).collect()
    assert len(scored) == odd_documents.count()
    assert {r.n_tokens for r in scored if r.doc_id in (2, 3, 4)} == {1}
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in scored)
    assert score_texts(odd_documents.limit(0), F.lit(False)).count() == 0
