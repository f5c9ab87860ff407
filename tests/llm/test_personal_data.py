import itertools
import random
import re

import numpy as np

from stockledger.llm.personal_data import KINDS, ShapeField, added_spans, find_personal_data, fit_field, passes_luhn, pattern_spans
from stockledger.llm.personal_examples import labelled_examples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up fragments that patterns could trip over.
PIECES = ["1", "2", "0", ".", "@", "a", "b.c", "+1", " ", "-", "(", ")", "%", "é", "\n", "255.", "4111111111111111", "٣"]


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def test_patterns_match_leftmost_and_without_overlap():
    random.seed(2)
    for _ in range(20_000):
        text = "".join(random.choices(PIECES, k=random.randrange(25)))
        spans = [(k, *m.span()) for k in KINDS for m in re.finditer(PATTERNS[k], text) if passes(k, m[0])]
        assert pattern_spans(text) == sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def test_decoding_finds_the_best_labels_of_each_run():
    random.seed(0)
    numbers = np.random.default_rng(0)
    field = ShapeField({}, numbers.normal(size=(6, 5)), numbers.normal(size=(5, 5)))
    runs = [[[random.randrange(6) for _ in range(2)] for _ in range(random.randrange(1, 6))] for _ in range(40)]

    def score(run, labels):
        seen = sum(field.weights[codes].sum(0)[label] for codes, label in zip(run, labels))
        return seen + field.moves[0, labels[0]] + field.moves[labels[-1], 0] + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))

    for run, labels in zip(runs, field.decode(runs)):
        best = max(score(run, other) for other in itertools.product(range(5), repeat=len(run)))
        assert abs(score(run, labels) - best) < 1e-9


def test_accuracy_on_held_out_sentences():
    rows, right = labelled_examples(), 0
    for fold in range(5):
        field = fit_field([row for at, row in enumerate(rows) if at % 5 != fold])
        right += sum(set(added_spans(field, [text], [[]])[0]) == set(spans) for text, spans in rows[fold::5])
    # Each fold lacks some way of writing that no other sentence shows.
    assert right >= 0.6 * len(rows)


def test_numbers_late_in_long_words_are_read():
    field = fit_field(labelled_examples())
    # A made-up line of data with a test card number written twice, which the patterns take for one.
    line = f"id;{'field;' * 30}card;4111111111111111 4111111111111111;{'field;' * 30}end"
    start = line.index("4111")
    assert pattern_spans(line) == []
    assert added_spans(field, [line], [[]]) == [[("card", start, start + 16), ("card", start + 17, start + 33)]]


def test_the_field_adds_to_the_patterns(spark, odd_documents):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    labelled = spark.createDataFrame(labelled_examples(), schema)
    # Made-up contact data: test card numbers, a 555 phone number and a documentation address.
    rows = [(1, "é card 4111111111111111 4111111111111111 and 192.0.2.7"), (2, "call (743) 555-0142 now"), (3, "in 2020, 3 of 17,000")]
    found = {r.id: r for r in find_personal_data(spark.createDataFrame(rows, "id int, text string"), labelled).collect()}
    assert [tuple(s) for s in found[1].pattern_spans] == [("ip", 45, 54)]
    assert [tuple(s) for s in found[1].added_spans] == [("card", 7, 23), ("card", 24, 40)]
    assert [tuple(s) for s in found[2].added_spans] == [("phone", 5, 19)]
    assert found[3].pattern_spans == found[3].added_spans == []
    odd = find_personal_data(odd_documents, labelled.limit(0)).collect()
    assert len(odd) == odd_documents.count() and all(not r.pattern_spans and not r.added_spans for r in odd)
