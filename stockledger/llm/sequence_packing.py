"""Packing tokenized documents into as few training sequences as possible.

Documents become pieces of at most one sequence's length, and only the number
of pieces of each length matters for the plan, which therefore stays small
however many documents there are:

1. Large lengths are sorted into groups of equal size, and each is rounded up to
   the longest of its group, which leaves few lengths.
2. For these, the mix of sequence layouts that needs the fewest sequences is
   found by linear programming; new layouts are added while they help.
3. Real pieces take the places of the rounded ones. The last place of a layout
   stays open, since a rounded length would fill it less exactly than step 4.
4. All other pieces, longest first, go where the least room remains.

Which lengths count as large depends on the corpus: several bounds are tried, and
the plan with the fewest sequences is kept.

Equal sequences are planned as one run. A run says which pieces of a length, by
their number, stand at which offset of which sequences, so placing the pieces is
one join on the length.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.session import materialize

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text before it joins bytes, and its one entry that is no text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LENGTH_GROUPS = 40
# Pieces of more than half, a third or an eighth of a sequence count as large.
LARGE_SHARES = (2, 3, 8)
ROWS_AT_ONCE = 2000
LETTERS, WIDE_BLANKS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
# First bytes of the characters among which are all white-space characters beyond ASCII.
WIDE_BLANKS[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where text can be cut without changing its tokens.

    A byte-level tokenizer never joins a space with what stands before it, a
    letter with a sign that follows it, or a line end with a visible character.
    """
    letter, solid = LETTERS[data], data > 0x20
    wide = np.flatnonzero(WIDE_BLANKS[data])
    for more in range(3):
        solid[np.minimum(wide + more, len(data) - 1)] = False
    cut = np.zeros(len(data), bool)
    # The mark for the end of a text has letters before a bar and is one entry.
    cut[1:] = letter[:-1] & ~letter[1:] & (data[1:] > 0x20) & (data[1:] < 0x80) & (data[1:] != ord("|"))
    cut[1:-1] |= (data[1:-1] == 0x20) & solid[:-2] & solid[2:]
    cut[2:] |= (data[1:-1] == 0x0A) & solid[:-2] & solid[2:]
    return cut


def _parts(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts; a last entry says where they end."""
    offsets = np.frombuffer(texts.buffers()[1], "<i8")[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _joined(data: np.ndarray, bounds: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype("<i8")), pa.py_buffer(data))


class Codes:
    """A byte-level vocabulary, from a file that ranks its entries."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, lines)}
        last = len(ranks)
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: last})
        self._bytes = np.zeros(last + 1, np.int64)
        self._bytes[[*ranks.values(), last]] = [*map(len, ranks), len(END_OF_TEXT)]

    def of(self, chunks: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row, and where each chunk's ids start and the last ones end.

        Chunks are tokenized in one go where they can be cut apart again.
        """
        data, offsets = _parts(chunks)
        runs = np.flatnonzero(~_cuts(data)[offsets[:-1]])
        texts = _joined(data, np.append(offsets[runs], len(data))).to_pylist()
        codes = (self._encoding.encode(text, allowed_special="all") for text in texts)
        ids = np.fromiter(chain.from_iterable(codes), np.uint32)
        return ids, np.searchsorted(np.cumsum(self._bytes[ids]), offsets, "right")


@lru_cache(maxsize=1)
def load_codes(path: str) -> Codes:
    """Workers serve many tasks, so each loads a vocabulary once."""
    return Codes(path)


def token_ids(texts: pa.Array, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids start; a last entry says where they end.

    Every different chunk between two cuts is tokenized once.
    """
    data, offsets = _parts(texts.fill_null("").cast(pa.large_string()))
    if not len(data):
        return np.empty(0, np.uint32), offsets
    cut = _cuts(data)
    cut[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(cut)
    chunks = _joined(data, np.append(starts, len(data))).dictionary_encode()
    known, bounds = codes.of(chunks.dictionary)
    which = chunks.indices.to_numpy()
    sizes = np.diff(bounds)[which]
    ends = np.cumsum(sizes)
    ids = known[np.repeat(bounds[which] - ends + sizes, sizes) + np.arange(ends[-1])]
    return ids, np.append(ends - sizes, ends[-1])[np.searchsorted(starts, offsets)]


def _ranks(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number the pieces of each length from how many were seen before, and count them as seen."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    ranks = np.empty(len(lengths), np.int64)
    ranks[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(lengths, minlength=len(seen))
    return ranks


def _cut_into_pieces(documents: DataFrame, key: str, text: str, capacity: int, end_id: int, path: str, keep_ids: bool) -> DataFrame:
    """One row per piece, numbered among the pieces of its length and task."""
    schema = T.StructType([T.StructField(key, documents.schema[key].dataType)])
    for name in ("piece", "start", "length", "ids_crc32", "task", "place"):
        schema = schema.add(name, T.IntegerType() if name in ("piece", "task") else T.LongType())
    if keep_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen, task = load_codes(path), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE)):
            ids, bounds = token_ids(batch.column(1), codes)
            rows, pieces, starts, parts = [], [], [], []
            for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                own = np.append(ids[begin:end], np.uint32(end_id))
                # Only the first piece may be short, so a document ends where a sequence ends.
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for piece, (first, last) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(first)
                    parts.append(own[first:last])
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths),
                pa.array([zlib.crc32(part.astype("<u4").tobytes()) for part in parts], pa.int64()),
                pa.array(np.full(len(parts), task, np.int32)),
                pa.array(_ranks(lengths, seen)),
            ]
            if keep_ids:
                columns.append(pa.array([part.astype(np.int32) for part in parts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select(key, text).mapInArrow(cut, schema)


def _best_layout(sizes: list[int], worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill one sequence with the greatest worth."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    sizes = np.array(sizes)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        gains = value[room - sizes[fits]] + worth[fits]
        best = int(gains.argmax())
        value[room], last[room] = (gains[best], fits[best]) if gains[best] > value[room - 1] else (value[room - 1], -1)
    layout, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            layout[last[room]] += 1
            room -= sizes[last[room]]
    return layout


def optimal_layouts(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Layouts (pieces of each size) and how often to use each, from the relaxed problem rounded down."""
    layouts = np.diag([float(capacity // size) for size in sizes])
    uses = np.array(counts) / layouts.diagonal()
    # Each exchange of a layout lowers the number of sequences or ends the search.
    for _ in range(100 * len(sizes)):
        worth = np.linalg.solve(layouts.T, np.ones(len(sizes)))
        layout = _best_layout(sizes, worth, capacity)
        if layout @ worth <= 1 + 1e-9:
            break
        change = np.linalg.solve(layouts, layout)
        limits = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        leaving = int(limits.argmin())
        uses = np.maximum(uses - limits[leaving] * change, 0)
        uses[leaving], layouts[:, leaving] = limits[leaving], layout
    found, left = [], list(counts)
    for column, use in sorted(enumerate(uses), key=lambda pair: -pair[1]):
        layout = [int(n) for n in layouts[:, column]]
        times = min([int(use + 1e-6), *[have // n for have, n in zip(left, layout) if n]])
        if times:
            found.append((layout, times))
            left = [have - n * times for have, n in zip(left, layout)]
    return found


class _Plan:
    """Runs (length, first piece, pieces, first sequence, offset), and the room that is left in sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: [0, n] for length, n in counts.items() if n}
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.rooms: list[tuple[int, int, int]] = []

    def _take(self, lengths: list[int], times: int) -> list[tuple[int, int, int]]:
        """The next pieces of a group as (length, first piece, pieces)."""
        taken = []
        for length in lengths:
            first, n = self.left[length]
            use = min(n, times)
            if use:
                taken.append((length, first, use))
                self.left[length] = [first + use, n - use]
                times -= use
        return taken

    def add_layout(self, groups: list[list[int]], times: int) -> None:
        """Fill new sequences with one piece of each given group of lengths."""
        slots = [self._take(lengths, times) for lengths in groups]
        ends = [list(accumulate(n for _, _, n in slot)) for slot in slots]
        begin = 0
        for end in sorted({end for slot in ends for end in slot}):
            offset = 0
            for slot, bounds in zip(slots, ends):
                at = bisect_left(bounds, begin + 1)
                length, first, n = slot[at]
                self.runs.append((length, first + begin - (bounds[at] - n), end - begin, self.sequences + begin, offset))
                offset += length
            self._leave_room(self.capacity - offset, self.sequences + begin, end - begin)
            begin = end
        self.sequences += times

    def _leave_room(self, room: int, sequence: int, n: int) -> None:
        if room and n:
            insort(self.rooms, (room, sequence, n))

    def _fill(self, length: int, room: int, sequence: int, n: int, each: int) -> None:
        """Put ``each`` pieces of a length into each of ``n`` sequences."""
        for number in range(each):
            first, have = self.left[length]
            self.runs.append((length, first, n, sequence, self.capacity - room + number * length))
            self.left[length] = [first + n, have - n]
        self._leave_room(room - each * length, sequence, n)

    def best_fit(self, length: int) -> None:
        """Put what is left of a length where the least room remains, then into new sequences."""
        while n := self.left[length][1]:
            at = bisect_left(self.rooms, (length, 0, 0))
            if at < len(self.rooms):
                room, sequence, free = self.rooms.pop(at)
            else:
                room, sequence = self.capacity, self.sequences
                free = -(-n // (room // length))
                self.sequences += free
            full = min(free, n // (room // length))
            if full:
                self._fill(length, room, sequence, full, room // length)
                self._leave_room(room, sequence + full, free - full)
            else:
                self._fill(length, room, sequence, 1, n)
                self._leave_room(room, sequence + 1, free - 1)


def _plan(counts: dict[int, int], capacity: int, groups: int, small: int) -> _Plan:
    plan = _Plan(counts, capacity)
    large = sorted((length for length in plan.left if small < length < capacity), reverse=True)
    if large:
        share = -(-sum(counts[length] for length in large) // groups)
        grouped: dict[int, list[int]] = {}
        for length, before in zip(large, accumulate((counts[length] for length in large), initial=0)):
            grouped.setdefault(before // share, []).append(length)
        members = list(grouped.values())
        for layout, times in optimal_layouts([m[0] for m in members], [sum(counts[x] for x in m) for m in members], capacity):
            places = [m for m, n in zip(members, layout) for _ in range(n)]
            plan.add_layout(places[: max(1, len(places) - 1)], times)
    for length in sorted(plan.left, reverse=True):
        plan.best_fit(length)
    return plan


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = LENGTH_GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Where all pieces go, from the number of pieces of each length.

    Returns runs (length, first, n, sequence, offset): pieces ``first`` to
    ``first + n - 1`` of this length go to the sequences from ``sequence`` on, one
    to each, at ``offset``.
    """
    plans = [_plan(counts, capacity, groups, capacity // share) for share in LARGE_SHARES]
    return min(plans, key=lambda plan: plan.sequences).runs


def pack_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    vocabulary: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """The place of every piece of every document in sequences of at most ``capacity`` tokens.

    Returns (key, piece, start, length, ids_crc32, sequence_id, offset), and with
    ``keep_ids`` also the tokens themselves, ``ids``. A document is its tokens and
    one end token; a NULL text is empty, so it is the end token alone. Longer
    documents are cut into whole sequences, behind a first piece that may be
    shorter. Repeated rows and rows without a key are packed like others, and an
    empty table gives no rows. ``vocabulary`` is a file of ranked byte-level
    entries that every worker can read; without it, ``byte_bpe_50k.tiktoken`` in
    the folder that TOKENIZER_DIR names is used.
    """
    spark = documents.sparkSession
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = materialize(_cut_into_pieces(documents, key, text, capacity, end_id, path, keep_ids))
    counted = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # One row for each possible length, and a plan that follows the lengths, not the documents.
    counts = {row["length"]: row["n"] for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(plan_sequences(counts, capacity), "length long, first long, n long, sequence long, offset long")
    ranked = pieces.join(numbered.select("length", "task", "before"), ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = ranked.join(F.broadcast(runs), "length").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n")))
    sequence = (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id")
    return placed.select(key, "piece", "start", "length", "ids_crc32", sequence, "offset", *(["ids"] if keep_ids else []))


def training_sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences, (sequence_id, input_ids), from pieces packed with their tokens."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("input_ids"))


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
