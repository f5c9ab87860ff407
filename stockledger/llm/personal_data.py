"""Personal data in texts: fixed patterns, and a conditional random field that learns from them.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers
that are written as expected. A linear-chain conditional random field then
reads the words around and between them by their shape, and adds what the
patterns reject or overlook, such as a number written twice in a row or a phone
number without its country code. It is trained on a small labelled table, to
which documents labelled by the patterns can be added.

Only words with a digit or an ``@`` can be personal data of these kinds. All
others are fixed as plain, which cuts a text into short runs of words that can
be decoded on their own with the same result. The runs of a whole batch of
texts are decoded together, word by word, in numpy.

Texts are read whole and where they lie; nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.personal_examples import labelled_examples

KINDS = ("email", "ip", "card", "phone")
LABELS = ("plain", *KINDS)

# Documents from which the labelled table of the patterns' own finds is made.
LABELLED_DOCUMENTS = 4000
TRAINING_STEPS = 120
# Longer runs are learnt from in pieces of this many words.
TRAINED_RUN = 40

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
LINE_SPACES = str.maketrans("\t\n\v\f\r", "     ")
# Long words, such as addresses of web pages and lines of data, are read in the parts between these characters.
LONG_WORD = re.compile(r"[^ ]{61,}")
PART_END = re.compile(r"[^\w.@+()%-]|_")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    total = 0
    for at, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + at % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _is_octet(part: str) -> bool:
    number = part.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple]:
    """Each ``@`` with the longest local part before it; time stays linear in texts without addresses."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple]:
    """(kind, start, end) of all pattern matches that pass the check of their kind, in reading order."""
    if not HINT.search(text):
        return []
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=_reading_order)


def _reading_order(span: tuple) -> tuple:
    return span[1], KINDS.index(span[0])


def _runs(text: str) -> Iterator[tuple[list, str, str]]:
    """Neighbouring words with a digit or an ``@``: their spans, and the words before and after them."""
    spaced = text.translate(LINE_SPACES) if HINT.search(text) else ""
    spaced = LONG_WORD.sub(lambda word: PART_END.sub(" ", word[0]), spaced)
    run, hint = [], HINT.search(spaced)
    while hint:
        start = spaced.rfind(" ", 0, hint.start()) + 1
        end = spaced.find(" ", hint.start())
        end = len(spaced) if end < 0 else end
        if run and spaced[run[-1][1] : start].strip(" "):
            yield _with_context(spaced, run)
            run = []
        run.append((start, end))
        hint = HINT.search(spaced, end)
    if run:
        yield _with_context(spaced, run)


def _with_context(text: str, run: list) -> tuple[list, str, str]:
    before = text[max(0, run[0][0] - 40) : run[0][0]].split(" ")
    after = text[run[-1][1] : run[-1][1] + 40].split(" ")
    return run, next((w for w in reversed(before) if w), ""), next((w for w in after if w), "")


RUN = re.compile(r"(.)\1+")


def word_shape(word: str) -> str:
    """Letters as a or A and digits as 9, with repeats folded into ``+``."""
    marks = "".join("9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:60])
    return RUN.sub(r"\1+", marks)


def word_features(word: str, before: str, after: str) -> list[str]:
    shape, digits = word_shape(word.rstrip(".,;:!?")), _digits(word[:60])
    long_number = f"luhn {passes_luhn(digits)}" if 14 <= len(digits) <= 19 else "short"
    return [
        f"shape {shape[:16]}",
        f"start {shape[:2]}",
        f"digits {min(len(digits), 20)}",
        f"number {long_number} {shape == '9+'}",
        f"dots {min(shape.count('.'), 4)} {'@' in shape}",
        f"before {word_shape(before)[:3]}",
        f"after {word_shape(after)[:3]}",
    ]


@dataclass
class ShapeField:
    """Weights of a linear-chain conditional random field over ``LABELS``."""

    features: dict = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1, len(LABELS))))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((len(LABELS), len(LABELS))))

    def codes(self, text: str, run: list, before: str, after: str, learn: bool = False) -> list[list[int]]:
        words = [before, *(text[a:b] for a, b in run), after]
        rows = []
        for at in range(1, len(words) - 1):
            names = word_features(words[at], words[at - 1], words[at + 1])
            if learn:
                rows.append([self.features.setdefault(name, len(self.features) + 1) for name in names])
            else:
                rows.append([self.features.get(name, 0) for name in names])
        return rows

    def decode(self, runs: list[list[list[int]]]) -> list[list[int]]:
        """The most likely labels of each run, by the Viterbi recursion over all runs at once.

        Runs are sorted by length, so each step works on those that go on.
        """
        order = sorted(range(len(runs)), key=lambda r: -len(runs[r]))
        sizes = np.array([len(runs[r]) for r in order])
        if not len(sizes):
            return []
        links, scores = [], np.zeros((0, len(LABELS)))
        for step in range(sizes[0]):
            going = int(np.searchsorted(-sizes, -step, "left"))
            seen = self.weights[np.array([runs[r][step] for r in order[:going]])].sum(axis=1)
            if step == 0:
                # The word before a run is plain.
                scores = seen + self.moves[0]
            else:
                ways = scores[:going, :, None] + self.moves
                links.append(ways.argmax(axis=1))
                scores = np.concatenate([ways.max(axis=1) + seen, scores[going:]])
        labels: list[list[int]] = [[] for _ in runs]
        last = (scores + self.moves[:, 0]).argmax(axis=1)
        for row, run in enumerate(order):
            path = [int(last[row])]
            for step in range(sizes[row] - 2, -1, -1):
                path.append(int(links[step][row][path[-1]]))
            labels[run] = path[::-1]
        return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def fit_field(labelled: list[tuple[str, list[tuple]]], steps: int = TRAINING_STEPS) -> ShapeField:
    """Train on (text, spans) rows by gradient ascent on the penalised likelihood.

    Without rows that hold a candidate word, the field labels everything plain.
    """
    model, runs, truth = ShapeField(), [], []
    for text, spans in labelled:
        for run, before, after in _runs(text or ""):
            codes = model.codes(text, run, before, after, learn=True)
            labels = [next((LABELS.index(k) for k, a, b in spans if a < end and start < b), 0) for start, end in run]
            for at in range(0, len(run), TRAINED_RUN):
                runs.append(codes[at : at + TRAINED_RUN])
                truth.append(labels[at : at + TRAINED_RUN])
    if not runs:
        return model
    order = sorted(range(len(runs)), key=lambda r: -len(runs[r]))
    sizes = np.array([len(runs[r]) for r in order])
    going = [int(np.searchsorted(-sizes, -step, "left")) for step in range(sizes[0])]
    seen = [np.array([runs[r][step] for r in order[:n]]) for step, n in enumerate(going)]
    right = [np.eye(len(LABELS))[[truth[r][step] for r in order[:n]]] for step, n in enumerate(going)]
    model.weights = np.zeros((len(model.features) + 1, len(LABELS)))
    parts = [model.weights, model.moves]
    speed, size = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for turn in range(1, steps + 1):
        slopes = _slopes(model, seen, right, going)
        for part, slope, v, s in zip(parts, slopes, speed, size):
            slope -= 0.1 * part
            v += 0.1 * (slope - v)
            s += 0.01 * (slope**2 - s)
            part += 0.2 * (v / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.99**turn)) + 1e-8)
        # Features never seen in training say nothing.
        model.weights[0] = 0
    return model


def _slopes(model: ShapeField, seen: list, right: list, going: list[int]) -> list[np.ndarray]:
    """Observed minus expected feature and transition counts, by the forward-backward recursion."""
    scores = [model.weights[codes].sum(axis=1) for codes in seen]
    forward = [scores[0] + model.moves[0]]
    for step in range(1, len(scores)):
        forward.append(scores[step] + _log_sum(forward[-1][: going[step], :, None] + model.moves, 1))
    backward = [np.tile(model.moves[:, 0], (n, 1)) for n in going]
    for step in range(len(scores) - 2, -1, -1):
        n = going[step + 1]
        backward[step][:n] = _log_sum(model.moves + (scores[step + 1] + backward[step + 1])[:, None, :], 2)
    total = _log_sum(forward[0] + backward[0], 1)
    weights, moves = np.zeros_like(model.weights), np.zeros_like(model.moves)
    ends = [*going[1:], 0]
    for step, n in enumerate(going):
        share = np.exp(forward[step] + backward[step] - total[:n, None])
        off = right[step] - share
        for column in seen[step].T:
            np.add.at(weights, column, off)
        if step == 0:
            moves[0] += off.sum(axis=0)
        else:
            ways = forward[step - 1][:n, :, None] + model.moves + (scores[step] + backward[step])[:, None, :]
            moves += right[step - 1][:n].T @ right[step] - np.exp(ways - total[:n, None, None]).sum(axis=0)
        moves[:, 0] += off[ends[step] :].sum(axis=0)
    return [weights, moves]


def _cut(text: str, run: list, labels: list[int]) -> Iterator[tuple]:
    """Spans of equally labelled neighbours; a new one starts where the one before is complete."""
    enough = {"email": 0, "ip": 0, "card": 14, "phone": 10}
    kind, start, end = None, 0, 0
    for (a, b), label in [*zip(run, labels), ((0, 0), 0)]:
        following = LABELS[label] if label else None
        if kind and (following != kind or len(_digits(text[start:end])) >= enough[kind]):
            shown = text[start:end]
            opening = "\"'[{<,;:" if kind == "phone" else "\"'([{<,;:"
            yield kind, end - len(shown.lstrip(opening)), start + len(shown.rstrip("\"')]}>.,;:!?"))
            kind = None
        if following:
            kind, start, end = following, start if kind else a, b


def added_spans(model: ShapeField, texts: list[str], base: list[list[tuple]]) -> list[list[tuple]]:
    """What the field finds in each text apart from the pattern matches in ``base``."""
    owners, runs, codes = [], [], []
    for at, text in enumerate(texts):
        for run, before, after in _runs(text):
            owners.append(at)
            runs.append(run)
            codes.append(model.codes(text, run, before, after))
    added: list[list[tuple]] = [[] for _ in texts]
    for at, run, labels in zip(owners, runs, model.decode(codes)):
        if any(labels):
            for span in _cut(texts[at], run, labels):
                if span[1] < span[2] and not any(a < span[2] and span[1] < b for _, a, b in base[at]):
                    added[at].append(span)
    return added


def _joined(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


SPAN = "struct<kind: string, start: int, end: int>"


def pattern_labels(documents: DataFrame, text: str = "text", key: str = "doc_id", limit: int = LABELLED_DOCUMENTS) -> DataFrame:
    """A labelled table (text, spans) of at most ``limit`` documents, labelled by the patterns.

    The documents are those whose keys have the smallest hashes.
    """

    @F.pandas_udf(f"array<{SPAN}>")
    def labelled(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in pattern_spans(t or "")])

    keys = documents.where(F.col(key).isNotNull()).select(key).orderBy(F.xxhash64(key), key).limit(limit)
    chosen = documents.where(F.col(key).isin([row[0] for row in keys.collect()])).select(F.col(text).alias("text"))
    return chosen.where(F.col("text").rlike("[0-9@]")).select("text", labelled("text").alias("spans"))


def find_personal_data(documents: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``added_spans`` to every row, each a list of (kind, start, end).

    Positions count code points, and ends are exclusive. ``labelled`` is a
    small table with text and spans; it is collected to train the field. NULL
    and empty texts have no spans. Columns of the two names are replaced.
    """
    rows = sorted((r.text or "", [tuple(s) for s in r.spans or []]) for r in labelled.select("text", "spans").collect())
    model = documents.sparkSession.sparkContext.broadcast(fit_field(rows))

    @F.pandas_udf(f"pattern_spans array<{SPAN}>, added_spans array<{SPAN}>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def named(spans: list[tuple]) -> list[dict]:
            return [dict(zip(("kind", "start", "end"), span)) for span in spans]

        for batch in batches:
            texts = [t or "" for t in batch]
            base = [pattern_spans(t) for t in texts]
            added = added_spans(model.value, texts, base)
            yield pd.DataFrame({"pattern_spans": list(map(named, base)), "added_spans": list(map(named, added))})

    kept = documents.drop("pattern_spans", "added_spans")
    return kept.withColumn("_found", found.asNondeterministic()(F.col(text))).select(*kept.columns, "_found.*")


def _listed(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    examples = spark.createDataFrame(labelled_examples(), f"text string, spans array<{SPAN}>")
    found = find_personal_data(documents, pattern_labels(documents).union(examples))
    kinds = F.transform("pattern_spans", lambda s: s["kind"])
    # Taking a kind out of the list shortens it by the number of its spans.
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    # Spans that start together follow the order of the kinds.
    rank = F.array(*map(F.lit, KINDS))
    ordered = F.transform(
        F.array_sort(
            F.transform(
                F.concat("pattern_spans", "added_spans"),
                lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s.alias("span")),
            )
        ),
        lambda s: s["span"],
    )
    return found.select("doc_id", *counts, F.sha2(_listed("pattern_spans"), 256).alias("base_sha256"), _listed(ordered).alias("spans"))
