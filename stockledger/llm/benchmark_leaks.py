"""Search for benchmark passages in training texts, allowing for small edits.

Texts and passages are compared as lower-case letters and digits without spaces
and ASCII punctuation. If a text holds a passage with at most a given number of
edits, the two share a minimum number of eight-byte grams, and all of them lie
on neighbouring diagonals: the place in the text minus the place in the passage
stays within the number of edits. Shared grams are therefore counted in
overlapping bands of diagonals. Bands that reach the minimum are verified by an
alignment confined to the band, so no passage within the budget is missed and
nothing beyond it is reported. Edits are counted in UTF-8 bytes. Short items
could be met by chance if edits were allowed, so they must stand in a text
unchanged and between word boundaries.

Every text is searched whole, where it lies; nothing is shuffled. Passages are
broadcast in blocks of a set size, and a larger benchmark takes more passes
over each text.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 8
# Edits allowed, as a share of the passage's length; must stay well below 1 / GRAM.
EDIT_SHARE = 0.08
# Longer items are searched as overlapping passages of this many bytes, so that a part of one is found too.
PASSAGE_BYTES = 200
# Shorter items must match letter by letter, as whole words.
EDITED_BYTES = 40
# Even shorter items, such as one-word answers, stand in many texts that leak nothing.
SHORTEST_BYTES = 16
BLOCK_BYTES = 4_000_000
# Grams looked up at once, and the size of the first lookup table in bits.
STEP = 1 << 20
TABLE_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)
# Between texts, so that no passage can stretch over two of them.
GAP = b"\0" * (2 * int(EDIT_SHARE * PASSAGE_BYTES) + GRAM)

LEFT_OUT = (string.whitespace + string.punctuation + "\0").encode()


def plain(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(None, LEFT_OUT)


def whole_words(passage: bytes) -> re.Pattern:
    """Finds a plain passage in a lower-case text where it begins and ends with a word."""
    between = f"[{re.escape(LEFT_OUT.decode())}]*"
    letters = between.join(map(re.escape, passage.decode("utf-8", "surrogatepass")))
    return re.compile(rf"(?<![^\W_]){letters}(?![^\W_])")


def passages_of(text: str | None, shortest: int = SHORTEST_BYTES) -> list[bytes]:
    """Overlapping passages that cover an item; none for an item that is too short."""
    data = plain(text)
    if len(data) < max(shortest, GRAM):
        return []
    last = max(0, len(data) - PASSAGE_BYTES)
    return [data[at : at + PASSAGE_BYTES] for at in sorted({*range(0, last, PASSAGE_BYTES // 2), last})]


def _grams(data: bytes) -> np.ndarray:
    """Every run of eight bytes as one number, without copying the text."""
    return np.ndarray((max(0, len(data) - GRAM + 1),), "<u8", data, 0, (1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * MIX) >> np.uint64(64 - TABLE_BITS)


class PassageIndex:
    """All grams of a block of passages, with where they stand."""

    def __init__(self, passages: list[tuple[int, bytes]]):
        self.items = [item for item, _ in passages]
        self.passages = [data for _, data in passages]
        lengths = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.edits = np.where(lengths < EDITED_BYTES, 0, EDIT_SHARE * lengths).astype(np.int64)
        self.words = {at: whole_words(p) for at, p in enumerate(self.passages) if len(p) < EDITED_BYTES}
        self.least = lengths - GRAM + 1 - GRAM * self.edits
        grams = np.concatenate([_grams(p) for p in self.passages])
        owner = np.repeat(np.arange(len(passages)), lengths - GRAM + 1)
        place = np.concatenate([np.arange(n - GRAM + 1) for n in lengths])
        order = np.argsort(grams, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(grams))
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[_slot(self.grams)] = True

    def search(self, data: bytes) -> list[tuple[int, int, int]]:
        """(passage, middle of the match, edits) for every band that holds a passage."""
        grams = _grams(data)
        steps = range(0, len(grams), STEP)
        hits = np.concatenate([np.flatnonzero(self.table[_slot(grams[at : at + STEP])]) + at for at in steps] or [np.zeros(0, int)])
        known = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        exact = self.grams[known] == grams[hits]
        hits, known = hits[exact], known[exact]
        # One row for each place in each passage where the gram stands.
        times = self.first[known + 1] - self.first[known]
        ends = np.cumsum(times)
        rows = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - times, times) + np.repeat(self.first[known], times)
        owner = self.owner[rows]
        diagonal = np.repeat(hits, times) - self.place[rows] + PASSAGE_BYTES
        n_bands = len(data) + 2 * PASSAGE_BYTES
        bands, shared = np.unique(owner * n_bands + diagonal // (self.edits[owner] + 1), return_counts=True)
        following = np.append(bands[1:] == bands[:-1] + 1, False) if len(bands) else np.zeros(0, bool)
        shared = shared + np.where(following, np.append(shared[1:], 0), 0)
        found = []
        for band in bands[shared >= self.least[bands // n_bands]]:
            passage, at = divmod(int(band), n_bands)
            edits = int(self.edits[passage])
            start = at * (edits + 1) - PASSAGE_BYTES
            match = align(self.passages[passage], data, start, 2 * (edits + 1), edits)
            if match:
                found.append((passage, *match))
        return found


def align(passage: bytes, data: bytes, start: int, width: int, edits: int) -> tuple[int, int] | None:
    """Fit a passage into ``data`` on the diagonals from ``start``, ``width`` of them and ``edits`` more on either side.

    Returns the middle of the match and its edits, or None beyond ``edits``.
    """
    first = max(0, start - edits)
    text = data[first : start + width + edits + len(passage)]
    at = text.find(passage)
    if at >= 0:
        return first + at + len(passage) // 2, 0
    span = max(1, len(text) - len(passage) + edits + 1)
    letters = np.frombuffer(text.ljust(len(passage) + span, b"\0"), dtype=np.uint8)
    steps = np.arange(span)
    cost = np.zeros(span, dtype=np.int64)
    for row, letter in enumerate(passage):
        kept = cost + (letters[row : row + span] != letter)
        dropped = np.append(cost[1:], len(passage)) + 1
        best = np.minimum(kept, dropped)
        # Letters added to the passage move along the row.
        cost = np.minimum.accumulate(best - steps) + steps
        if cost.min() > edits:
            return None
    return first + int(cost.argmin()) + len(passage) // 2, int(cost.min())


def search_texts(index: PassageIndex, texts: list[str | None]) -> list[list[dict]]:
    """For each text the items it leaks, each with its fewest edits."""
    found: list[dict] = [{} for _ in texts]
    parts = [plain(text) for text in texts]
    starts = np.cumsum([0] + [len(part) + len(GAP) for part in parts])
    for passage, middle, edits in index.search(GAP.join(parts)):
        at, item = int(np.searchsorted(starts, middle, "right")) - 1, index.items[passage]
        if passage not in index.words or item in found[at] or index.words[passage].search(texts[at].lower()):
            found[at][item] = min(edits, found[at].get(item, edits))
    return [[{"item_id": item, "edits": edits} for item, edits in sorted(leaks.items())] for leaks in found]


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", shortest: int = SHORTEST_BYTES) -> DataFrame:
    """Add ``leaks``, the benchmark items that each text holds, as (item_id, edits).

    ``benchmark`` has item_id and text. All rows stay, repeated ones too. NULL
    and empty texts leak nothing, and items without text or id are not
    searched. Items with fewer than ``shortest`` bytes of letters and digits are
    not searched either; it can be lowered to 8. A column named leaks is replaced.
    """
    spark = documents.sparkSession

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda item: passages_of(item, shortest))

    passages = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), F.explode(cut("text")).alias("passage")
    ).distinct()
    size = passages.agg(F.coalesce(F.sum(F.length("passage")), F.lit(0))).first()[0]
    blocks = math.ceil(size / BLOCK_BYTES)
    leaks = [F.array().cast("array<struct<item_id: bigint, edits: int>>")]
    for block in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("item_id", "passage"), F.lit(blocks)) == block).collect()
        if rows:
            leaks.append(_searcher(spark.sparkContext.broadcast(PassageIndex([(r.item_id, bytes(r.passage)) for r in sorted(rows)])))(F.col(text)))
    return documents.withColumn("leaks", F.concat(*leaks))


def _searcher(index):
    @F.pandas_udf("array<struct<item_id: bigint, edits: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(search_texts(index.value, texts.tolist()), dtype=object)

    return search.asNondeterministic()


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with the edits between them."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_leaks(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")
