"""Packing: the plan's own rules, tokens against the tokenizer, and finished sequences against the texts."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockledger.llm.sequence_packing import VOCABULARY, Codes, pack_corpus, pack_documents, plan_sequences, token_ids, training_sequences
from tests.conftest import data_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
# The same vocabulary in another library's format: the ids must agree.
WHOLE = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
CODES = Codes(os.path.join(FOLDER, VOCABULARY))


def sequences_of(runs, counts, capacity):
    """The sequences of a plan; every piece stands once, without a gap and within the capacity."""
    placed, held = defaultdict(list), defaultdict(list)
    for length, first, n, sequence, offset in runs:
        placed[length] += range(first, first + n)
        for number in range(sequence, sequence + n):
            held[number].append((offset, length))
    assert {length: sorted(ranks) for length, ranks in placed.items()} == {length: list(range(n)) for length, n in counts.items() if n}
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(held) == list(range(len(held)))
    return len(held)


def best_fit_decreasing(counts, capacity):
    rooms = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is None:
            room = capacity
        else:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(0, 12), max_size=12))
def test_plan_places_every_piece_as_tightly_as_best_fit(counts):
    assert sequences_of(plan_sequences(counts, 20), counts, 20) <= best_fit_decreasing(counts, 20)


def test_layouts_beat_best_fit_where_lengths_match_badly():
    rng = np.random.default_rng(3)
    counts = Counter(rng.integers(300, 601, 3000).tolist())
    assert sequences_of(plan_sequences(counts), counts, 1024) < best_fit_decreasing(counts, 1024)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["<|endoftext|>", *"ab Z'st9.,-\n\t\u00e9\u00a0\u2003\u3000\u201c\u4e2d\U0001d4b3\x85\x1f"]), max_size=30).map("".join), min_size=1, max_size=4))
def test_tokens_are_those_of_whole_texts(texts):
    ids, bounds = token_ids(pa.array(texts), CODES)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [WHOLE.encode(text, add_special_tokens=False).ids for text in texts]


def test_sequences_hold_every_document_once(spark, odd_documents):
    packed = pack_documents(odd_documents, capacity=64, keep_ids=True).cache()
    rows = packed.collect()
    joined = {row["sequence_id"]: row["input_ids"] for row in training_sequences(packed).collect()}
    expected = Counter()
    for row in odd_documents.select("doc_id", "text").collect():
        ids = WHOLE.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        head = len(ids) % 64
        cuts = [0, *range(head or 64, len(ids) + 1, 64)]
        expected.update((row["doc_id"], piece, a, tuple(ids[a:b])) for piece, (a, b) in enumerate(zip(cuts, cuts[1:])))
    found = Counter()
    for row in rows:
        ids = joined[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        found[row["doc_id"], row["piece"], row["start"], tuple(ids)] += 1
    assert found == expected
    assert sum(map(len, joined.values())) == sum(row["length"] for row in rows)
    assert pack_documents(odd_documents.limit(0)).count() == 0


def test_corpus_job_returns_its_columns(spark):
    packed = pack_corpus(spark, data_dir("sf0.001"))
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    filled = packed.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert filled.max() == pytest.approx(1024) and filled.sum() / len(filled) > 0.97 * 1024
