"""Fixed phrases of a corpus: runs of words that stand together more often than their parts suggest.

Documents are read once into shards: blocks of text in one language, with words as
numbers. Rare words cut the text like punctuation does, as no frequent phrase has
one. Each shard gets an FM-index: its positions sorted by the words that follow,
the word before each of them (the Burrows-Wheeler transform), and the step from
a position's row to the row of the position after it. Equal runs of words are
then an interval of rows, and stepping ahead from it reads the words.

The runs of all shards meet by their first words, where every phrase is counted
that a run begins with, whatever its length. So the text is shuffled once, and
what is shuffled grows with the text, not with the number of frequent phrases.
Runs that begin with very common words are dealt out by more of their words, and
the counts of their shorter phrases are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.session import materialize

MAX_WORDS = 5
MIN_COUNT = 100
# A phrase is dropped when a longer one around it is at least this often found, in percent.
COVERED_PERCENT = 100
BEST = 2000
UNKNOWN = "und"
# Text of one shard; an index takes about ten times as much memory while it is built.
SHARD_BYTES = 8 << 20
ROWS_AT_ONCE = 1000
# A shard is stored in rows of so many entries, as readers hold thousands of rows at once.
ROW_ENTRIES = 256
# About so many positions of the text are counted together.
COUNTED_AT_ONCE = 1_000_000
# Frequent words are numbered in so many series, each in one task.
SERIES = 1024
TOP_PIECES = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
CUTS, BLANKS = np.zeros(256, bool), np.zeros(256, bool)
CUTS[[*b".,;:!?\n\x0b\x0c\r"]] = True
BLANKS[[*b" \t"]] = True

SHARD = "shard long, lang string, part int, words array<string>, counts array<long>, codes array<int>"
RUNS = "part int, runs binary"
COUNTED = "id array<int>, a long"


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of some texts, how often each occurs, and all words in a row as numbers.

    Words are numbered from 1; a 0 stands before each piece of text.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "<i8")[texts.offset : texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    first = np.zeros(len(data), bool)
    first[(offsets - offsets[0])[offsets < offsets[-1]]] = True
    inside = ~(CUTS[data] | BLANKS[data])
    begins = inside & first
    begins[1:] |= inside[1:] & ~inside[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return pa.array([], pa.large_string()), np.empty(0, np.int64), np.empty(0, np.int32)
    piece = np.cumsum(CUTS[data] | first, dtype=np.int32)[starts]
    bounds = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, np.count_nonzero(inside))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype("<i8")), pa.py_buffer(data[inside])).dictionary_encode()
    codes = words.indices.to_numpy()
    pieces = np.flatnonzero(np.diff(piece, prepend=-1))
    return words.dictionary, np.bincount(codes), np.insert(codes + 1, pieces, 0).astype(np.int32)


def in_rows(columns: dict[str, pa.Array]) -> dict[str, pa.Array]:
    """Long columns cut into lists of ``ROW_ENTRIES``, with the number of each row as ``part``; shorter columns end in empty lists."""
    rows = max(1, *(-(-len(column) // ROW_ENTRIES) for column in columns.values()))
    cuts = np.arange(rows + 1) * ROW_ENTRIES
    lists = {name: pa.ListArray.from_arrays(pa.array(np.minimum(cuts, len(c)), pa.int32()), c) for name, c in columns.items()}
    return {"part": pa.array(np.arange(rows), pa.int32())} | lists


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of about equal size from batches (lang, text)."""
    number = TaskContext.get().partitionId() << 32

    def shards(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal number
        block = pa.Table.from_batches(rows).combine_chunks()
        langs = block.column(0).combine_chunks().dictionary_encode()
        for at, lang in enumerate(langs.dictionary.to_pylist()):
            texts = block.column(1).filter(pa.array(langs.indices.to_numpy() == at)).combine_chunks()
            words, counts, codes = word_codes(texts)
            rows = in_rows({"words": words.cast(pa.string()), "counts": pa.array(counts, pa.int64()), "codes": pa.array(codes, pa.int32())})
            same = {"shard": pa.repeat(pa.scalar(number, pa.int64()), len(rows["part"])), "lang": pa.repeat(pa.scalar(lang, pa.string()), len(rows["part"]))}
            yield pa.RecordBatch.from_pydict(same | rows)
            number += 1

    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            held.append(batch.slice(at, ROWS_AT_ONCE))
            size += held[-1].nbytes
            if size >= SHARD_BYTES:
                yield from shards(held)
                held, size = [], 0
    if held:
        yield from shards(held)


def fm_index(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Row by row of the sorted positions: the word there, and the row of the position after it.

    Positions are sorted by ``depth`` words, which is as far as phrases reach. The
    row after follows from the transform alone: sorted by the word before them,
    rows stand in the order of the positions before.
    """
    ranks, width = {1: words.astype(np.int64)}, 1
    rank = ranks[1]
    while width < depth:
        more = max(known for known in ranks if known <= depth - width)
        keys = rank * (ranks[more].max() + 1) + np.roll(ranks[more], -width)
        width += more
        rank = np.unique(keys, return_inverse=True)[1]
        ranks[width] = rank
    order = np.argsort(rank, kind="stable")
    return words[order], np.argsort(words[order - 1], kind="stable")


def word_runs(first: np.ndarray, ahead: np.ndarray, depth: int) -> np.ndarray:
    """The different runs of two to ``depth`` words up to the next cut, a column each, with their number in the last row.

    Shorter runs are filled up with zeros.
    """
    runs, rows = np.zeros((depth + 1, len(first)), np.int32), np.arange(len(first))
    runs[0] = first
    for at in range(1, depth):
        rows = ahead[rows]
        runs[at] = np.where(runs[at - 1] > 0, first[rows], 0)
    bounds = np.flatnonzero(np.append(True, (runs[:, 1:] != runs[:, :-1]).any(axis=0)))
    runs = runs[:, bounds]
    runs[depth] = np.diff(np.append(bounds, len(first)))
    return runs[:, runs[1] > 0]


def run_parts(runs: np.ndarray, common: np.ndarray, parts: int) -> np.ndarray:
    """The part in which each run is counted, by its first two words, or by more while all before are common.

    ``common`` tells for each word whether it and all before it are. Part // ``parts`` is how many more words.
    """
    factor = np.uint64(0x9E3779B97F4A7C15)
    words = runs[:-1].astype(np.uint64)
    mixed, more = words[0] * factor + words[1], np.zeros(runs.shape[1], np.int64)
    for before, word in zip(common[1:], words[2:]):
        mixed = np.where(before, mixed * factor + word, mixed)
        more += before
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)
    return more * parts + (mixed % np.uint64(parts)).astype(np.int64)


def packed(runs: np.ndarray) -> bytes:
    """Runs as bytes, with the high bytes of all numbers together, as most are zero."""
    return np.ascontiguousarray(runs, "<i4").view(np.uint8).reshape(*runs.shape, 4).transpose(0, 2, 1).tobytes()


def unpacked(data: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(rows, 4, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view("<i4")[:, :, 0]


def _column(table: pa.Table, name: str) -> np.ndarray:
    """The numbers of a list column over all rows of a shard, in order."""
    return table.select(["part", name]).sort_by("part").column(name).combine_chunks().flatten().to_numpy()


def _index_shards(depth: int, parts: int):
    def index(shard: pa.Table, frequent: pa.Table) -> pa.Table:
        codes = _column(shard, "codes")
        # The number of each word in this shard's index, and in the whole corpus.
        frequent = frequent.sort_by("at")
        numbers = np.zeros(int(codes.max(initial=0)) + 1, np.int32)
        numbers[frequent.column("at").to_numpy() + 1] = np.arange(1, len(frequent) + 1)
        names, common = np.append(0, frequent.column("id").to_numpy()), np.append(False, frequent.column("common").to_numpy())
        words = numbers[codes]
        # One cut in a row is enough.
        words = np.append(0, words[(words > 0) | (np.roll(words, 1) > 0)])
        runs = word_runs(*fm_index(words, depth), depth)
        common = np.logical_and.accumulate(common[runs[:-1]])
        runs[:-1] = names[runs[:-1]]
        part = run_parts(runs, common, parts)
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        pieces = [packed(runs[:, rows]) for rows in np.split(order, starts[1:])] if len(found) else []
        return pa.table({"part": pa.array(found, pa.int32()), "runs": pa.array(pieces, pa.binary())})

    return index


def _count_runs(depth: int, parts: int, min_count: int):
    def count(dealt: pa.Table) -> pa.Table:
        # Phrases of fewer words than runs were dealt out by are counted in other parts too.
        whole = dealt.column("part")[0].as_py() // parts + 2
        runs = np.concatenate([unpacked(piece.as_py(), depth + 1) for piece in dealt.column("runs")], axis=1)
        phrase, found = runs[0].astype(np.int64), []
        for size in range(2, depth + 1):
            keys, at, phrase = np.unique(phrase << 32 | runs[size - 1], return_index=True, return_inverse=True)
            counts = np.bincount(phrase, runs[-1], len(keys)).astype(np.int64)
            kept = (counts >= min_count) | (size < whole)
            ids = pa.array(runs[:size, at[kept]].T.ravel(), pa.int32())
            offsets = pa.array(np.arange(0, len(ids) + 1, size), pa.int32())
            found.append(pa.table({"id": pa.ListArray.from_arrays(offsets, ids), "a": counts[kept]}))
            if size < depth:
                longer = kept[phrase] & (runs[size] > 0)
                runs, phrase = runs[:, longer], phrase[longer]
        return pa.concat_tables(found)

    return count


def _frequent_words(words: DataFrame, min_count: int) -> DataFrame:
    """Where words stand that are frequent in their language: (shard, at, id, a, lang, word).

    Numbers start from 1, with low ones for the most frequent words. Only the first place of a word has its ``lang`` and ``word``.
    """
    same = Window.partitionBy("series", "lang", "word")
    # Each series numbers its own words, so no task sorts all of them.
    dealt = words.withColumn("series", F.pmod(F.xxhash64("lang", "word"), F.lit(SERIES)).cast("int")).repartition("series")
    often = dealt.withColumns({"a": F.sum("n").over(same), "first": F.min("shard").over(same)}).where(F.col("a") >= min_count)
    row = F.dense_rank().over(Window.partitionBy("series").orderBy(F.desc("a"), "lang", "word"))
    named = [F.when(F.col("shard") == F.col("first"), F.col(name)).alias(name) for name in ("lang", "word")]
    return materialize(often.select("shard", "at", ((row - 1) * SERIES + F.col("series") + 1).alias("id"), "a", *named))


def _phrases(documents: DataFrame, text: str, lang: str, max_words: int, min_count: int) -> tuple[list[DataFrame], DataFrame]:
    """Frequent phrases by number of words, from one word on, and how many words each language has.

    A phrase has the counts of its first words, ``heads``, and of its last words, ``tails``, by their number.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    shards = materialize(texts.mapInArrow(_read_shards, SHARD))
    words = shards.select("shard", "lang", "part", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    words = words.select(
        "shard", "lang", (F.col("part") * ROW_ENTRIES + F.col("at")).alias("at"), F.col("w.words").alias("word"), F.col("w.counts").alias("n")
    )
    places = _frequent_words(words, min_count)
    frequent = places.where(F.col("word").isNotNull())
    total = frequent.agg(F.sum("a")).first()[0] or 0
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // COUNTED_AT_ONCE))
    places = places.select(F.col("shard").alias("within"), "at", "id", (F.col("a") > total // parts).alias("common"))
    runs = shards.select("shard", "part", "codes").groupBy("shard").cogroup(places.groupBy("within")).applyInArrow(_index_shards(max_words, parts), RUNS)
    counted = runs.groupBy("part").applyInArrow(_count_runs(max_words, parts, min_count), COUNTED)
    phrases = materialize(counted.groupBy("id").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count))
    levels = [frequent.select(F.array("id").alias("id"), "lang", F.array("word").alias("words"), "a", F.array("a").alias("heads"), F.array("a").alias("tails"))]
    for size in range(2, max_words + 1):
        found = phrases.where(F.size("id") == size).select("id", "a", F.slice("id", 1, size - 1).alias("head"), F.slice("id", 2, size - 1).alias("tail"))
        heads = levels[-1].select(F.col("id").alias("head"), "lang", "words", "heads")
        tails = levels[-1].select(F.col("id").alias("tail"), F.slice("words", -1, 1).alias("last"), "tails")
        longer = found.join(heads, "head").join(tails, "tail").select(
            "id", "head", "tail", "lang", F.concat("words", "last").alias("words"), "a",
            *[F.concat(c, F.array("a")).alias(c) for c in ("heads", "tails")],
        )
        levels.append(materialize(longer))
    return levels, shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))


def _uncovered(phrases: DataFrame, longer: DataFrame | None, percent: int) -> DataFrame:
    """Phrases that no phrase one word longer covers; if a still longer one does, so does one of these."""
    if longer is None:
        return phrases
    around = longer.select(F.explode(F.array("head", "tail")).alias("id"), F.col("a").alias("around")).groupBy("id").agg(F.max("around").alias("around"))
    return phrases.join(around, "id", "left").where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("a")))


def _weakest_cut(words: int) -> Column:
    """The cut with the lowest score, the earliest of several: (score, k, l, r)."""
    wide = "decimal(38,0)"

    def cut(k: int) -> Column:
        left, right = F.col("heads")[k - 1], F.col("tails")[words - k - 1]
        together = (F.col("a").cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)")).cast(wide) * F.lit(1000).cast("decimal(4,0)")
        apart = left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
        return F.struct(F.call_function("div", together, apart).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*[cut(k) for k in range(1, words)]))


def mine_phrases(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
    best: int = BEST,
) -> DataFrame:
    """The strongest phrases of two words or more in each language.

    Returns (lang, rank, phrase, a, l, r, n, score). ``a`` is how often the phrase
    occurs, ``n`` the number of words of the language. The phrase is cut in two
    where that gives the lowest score, 1000 * a * n / (l * r) without its fraction,
    with ``l`` and ``r`` for how often both parts occur.

    Words are what blanks and tabs separate, with A-Z in lower case; phrases do not
    cross the signs ``.,;:!?`` or line ends. A NULL text counts as empty, a NULL
    language is ``und``, repeated rows count each, and an empty table gives no rows.
    """
    levels, totals = _phrases(documents, text, lang, max_words, min_count)
    scored = []
    for words, phrases in enumerate(levels[1:], 2):
        left = _uncovered(phrases, levels[words] if words < max_words else None, covered_percent).join(totals, "lang")
        scored.append(left.select("lang", F.array_join("words", " ").alias("phrase"), "a", "n", _weakest_cut(words).alias("cut")))
    found = reduce(DataFrame.union, scored).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each piece of a language come together, so no task sorts a whole language.
    pieces = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PIECES))).orderBy(*order)
    near = found.withColumn("rank", F.row_number().over(pieces)).where(F.col("rank") <= best)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
