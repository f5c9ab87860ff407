"""The filter audit against a plain rerun of every order over made-up documents."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from stockledger.llm.filter_audit import audit_filters, document_filter_audit
from tests.conftest import data_dir


def failed(rows, labels):
    """Per row: part, set of failed filters, good, toxic."""
    out = []
    for key, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = set()
        if len(words) < 200:
            fails.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
            fails.add("C")
        if re.search(r"[#$%&*|]", text):
            fails.add("D")
        if key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in rows):
            fails.add("E")
        marks = [(q, t) for k, q, t in labels if k is not None and k == key]
        out.append((lang or "", fails, any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)))
    return out


def rerun(rows, labels):
    docs = failed(rows, labels)
    counts, removed_by = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                redundant = sum(name in d[1] for d in docs if d[0] == part) - len(gone)
                only = sum(d[1] == {name} for d in docs if d[0] == part)
                left = [d for d in left if name not in d[1]]
                counts[part, "".join(order), step] = (len(left), len(gone), redundant, only, sum(d[2] for d in gone), sum(d[3] for d in gone))
                removed_by[part, name] += len(gone)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in counts.items()}


def by_place(result):
    found = [tuple(row) for row in result.collect()]
    assert len({row[:3] for row in found}) == len(found)
    return {row[:3]: row[3:] for row in found}


def test_equals_a_rerun_of_every_order(spark):
    long = " ".join(f"word{i}" for i in range(220))
    rows = [
        (1, long, "en"),
        (2, long, "en"),
        (2, long, "en"),
        (3, long, "de"),
        (4, long + " 100%", "en"),
        (5, "same " * 250, "en"),
        (6, "SHOUTING " * 250, None),
        (7, "A short # one", "en"),
        (8, "A short # one", ""),
        (9, None, "en"),
        (10, "", "en"),
        (None, "", "en"),
        (None, long, "de"),
        (11, "\t\n \r", "en"),
        (12, "naïve " + long.upper(), "de"),
    ]
    labels = [(1, 1, 0), (2, 1, None), (4, 0, 1), (4, None, 0), (5, None, None), (7, 1, 1), (99, 1, 1), (None, 1, 1)]
    found = audit_filters(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    assert by_place(found) == rerun(rows, labels)


def test_odd_rows_and_no_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    rows = [(r[0], r[1], "host") for r in odd_documents.select("doc_id", "text").collect()]
    held = odd_documents.withColumn("lang", F.lit("host"))
    assert by_place(audit_filters(held, labels)) == rerun(rows, [(1, 1, 0)])
    assert audit_filters(held.limit(0), labels).count() == 0


def test_document_job_returns_its_columns(spark):
    found = document_filter_audit(spark, data_dir("sf0.001"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert found.count() % 600 == 0
