"""Passages that repeat across documents, exactly or nearly.

Paragraphs are the lines of a text, and also the lines up to a blank one taken
together, as a paragraph may be wrapped. Each long enough one gets a MinHash
signature over its word shingles, cut into bands that are short so that few
similar pairs are missed. Paragraphs that share a band are compared by their
exact Jaccard similarity, and groups are what similar pairs connect; the first
paragraph of a group stays, the others are removed.

A repeated passage can also stand inside a longer paragraph. Texts are therefore
also read in blocks of words that begin where the smallest hash of a sliding
window lies. Two texts that share a passage of more than 50 words share such a
place and the whole block after it, whatever surrounds the passage. From the
blocks, the words on both sides are compared up to the ends of the passage.

Equal paragraphs and blocks are folded before anything is compared. In a band
shared by many different paragraphs, each is first compared with the one whose
shingles are the most common, as an original is among its copies. What this
leaves in separate groups is searched by a prefix filter: two similar paragraphs
share one of their rarest shingles. Pairs within a group need no comparison, and
bit sketches rule out most others before any text is read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.graph import connected_components
from stockledger.operators.skew import SALT, HotKeys, broadcast_if_small, find_hot_keys
from stockledger.session import materialize

PARAGRAPH_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Pairs at the least similarity share one of the bands with a chance of 99.8 %.
BANDS = 6
BAND_HASHES = 2
# A window of 16 shingles, 20 words, and a block of 35 fit into any 51 words.
WINDOW = 16
BLOCK_WORDS = 35
# Bands with up to this many paragraphs are compared pair by pair.
PAIRWISE_MEMBERS = 12
# Similar paragraphs differ in at most this share of all their shingles.
APART_SHARE = (1 - SIMILARITY) / (1 + SIMILARITY)
# And they have at least this share of all their shingles in common.
COMMON_SHARE = SIMILARITY / (1 + SIMILARITY)
# Enough that paragraphs of several hundred words rarely differ in the same bits.
SKETCH_BITS = 1024
# A shared passage goes on for fewer words than a window has places, before its first block and after its last.
BESIDE_WORDS = WINDOW - 1
# Texts are read together up to about this many words, which stay in a processor's cache.
WORDS_AT_ONCE = 1 << 16
PRIME = 0x100000001B3
# A unit with more than this many fair parts of all repeats is split; so at most one in four partitions has one.
HOT_PARTS = 4

UNITS = "key long, blocks array<struct<hash: bigint, start: int>>, lines array<struct<hash: bigint, line: int, n_lines: int, start: int, stop: int, bands: array<bigint>>>"


class WordHashes(dict):
    """Hashes of words, remembered while they are few."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A polynomial of each run of ``size`` word hashes, built from runs of half the length."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    total, length = words, 1
    for odd in bin(size)[3:]:
        total = total[:-length] * np.uint64(pow(PRIME, length, 1 << 64)) + total[length:]
        length *= 2
        if odd == "1":
            total = total[:-1] * np.uint64(PRIME) + words[length:]
            length += 1
    return total


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` word hashes."""
    return _mixed(_runs(words, size), size)


def least_places(shingles: np.ndarray) -> np.ndarray:
    """For each window of shingles, the first place of its smallest hash."""
    if len(shingles) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    least, places, width = shingles, np.arange(len(shingles)), 1
    while width < WINDOW:
        # The second half of a wider window may overlap the first.
        step = min(width, WINDOW - width)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        places = np.where(later, places[step:], places[:-step])
        width += step
    return places


SALTS = np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
PLACES = np.uint64(PRIME) ** np.arange(BAND_HASHES, dtype=np.uint64)


def paragraph_bands(shingles: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The band keys of each paragraph's MinHash signature; a paragraph is a range of shingles."""
    if not len(starts):
        return np.zeros((0, BANDS), dtype=np.int64)
    bounds = np.stack([starts, stops], axis=1).ravel()
    # The last range may end with the shingles, where reduceat needs one more value.
    least = [np.minimum.reduceat(np.append(_mixed(shingles ^ salt, 1), np.uint64(0)), bounds)[::2] for salt in SALTS]
    rows = np.stack(least, axis=1).reshape(-1, BANDS, BAND_HASHES) * PLACES
    return _mixed(rows.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64), 2).view(np.int64)


NOTHING = np.zeros(0, dtype=np.int64)


def paragraph_hash(coded: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(coded.tobytes()) - (1 << 63)


def read_words(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, list[tuple]]:
    """The word hashes of a text and its long paragraphs as (line, n_lines, start, stop); places count words."""
    words, lines = [], []
    # Where the lines since the last blank one begin: line and word.
    first, begin = 0, 0
    for number, line in enumerate([*(text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"), b""]):
        own = line.split()
        if len(own) >= PARAGRAPH_WORDS:
            lines.append((number, 1, len(words), len(words) + len(own)))
        if not own:
            if number - first > 1 and len(words) - begin >= PARAGRAPH_WORDS:
                lines.append((first, number - first, begin, len(words)))
            first, begin = number + 1, len(words)
        words += own
    if len(words) < PARAGRAPH_WORDS:
        words = []
    return np.array(list(map(hashes.__getitem__, words)), dtype=np.uint64), lines


def read_units(texts: list[tuple[np.ndarray, list[tuple]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple], np.ndarray]:
    """The units of several texts: blocks of each text, their hashes and places, paragraphs with their hash, and bands."""
    lengths = np.array([len(words) for words, _ in texts])
    begins = np.cumsum(lengths) - lengths
    words = np.concatenate([words for words, _ in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    left = (begins + lengths)[owner] - np.arange(len(words))
    shingles = _shingles(words, SHINGLE_WORDS)
    places = least_places(shingles)
    # Neither a window nor a block reaches into the next text.
    starts = np.unique(places[left[: len(places)] >= WINDOW + SHINGLE_WORDS - 1])
    starts = starts[left[starts] >= BLOCK_WORDS]
    blocks = _mixed(_runs(words, BLOCK_WORDS)[starts], BLOCK_WORDS).view(np.int64)
    paragraphs = [(paragraph_hash(coded[line[2] : line[3]]), *line) for coded, lines in texts for line in lines]
    ranges = np.array([(begin + line[2], begin + line[3]) for begin, (_, lines) in zip(begins, texts) for line in lines], dtype=np.int64)
    ranges = ranges.reshape(-1, 2)
    bands = paragraph_bands(shingles, ranges[:, 0], ranges[:, 1] - SHINGLE_WORDS + 1)
    return np.bincount(owner[starts], minlength=len(texts)), blocks, starts - begins[owner[starts]], paragraphs, bands.ravel()


def _list_column(sizes: np.ndarray | list[int], fields: dict) -> pa.ListArray:
    """One list of structs per row, from flat columns."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def units_of(keys: pa.Array, texts: pa.Array, hashes: WordHashes) -> pa.RecordBatch:
    """A batch of texts as one row of units each."""
    units, n_lines, waiting, n_words = [], [], [], 0
    for at, text in enumerate(texts, 1):
        words, lines = read_words(text.as_py(), hashes)
        waiting.append((words, lines))
        n_lines.append(len(lines))
        n_words += len(words)
        if n_words >= WORDS_AT_ONCE or at == len(texts):
            units.append(read_units(waiting))
            waiting, n_words = [], 0
    n_blocks, hashed, starts, bands = (np.concatenate([NOTHING, *(u[at] for u in units)]) for at in (0, 1, 2, 4))
    blocks = {"hash": pa.array(hashed), "start": pa.array(starts.astype(np.int32))}
    paragraphs = [p for u in units for p in u[3]]
    kinds = {"hash": pa.int64()} | dict.fromkeys(["line", "n_lines", "start", "stop"], pa.int32())
    lines = {name: pa.array([p[at] for p in paragraphs], kind) for at, (name, kind) in enumerate(kinds.items())}
    lines["bands"] = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32)), pa.array(bands))
    columns = [keys, _list_column(n_blocks, blocks), _list_column(n_lines, lines)]
    return pa.RecordBatch.from_arrays(columns, ["key", "blocks", "lines"])


def similarity(a: str, b: str) -> float:
    """Jaccard similarity of the word shingles of two paragraphs."""
    sets = []
    for text in (a, b):
        words = text.encode("utf-8", "surrogatepass").lower().split()
        sets.append(set(zip(*(words[at:] for at in range(SHINGLE_WORDS)))))
    return len(sets[0] & sets[1]) / max(1, len(sets[0] | sets[1]))


def shingle_sketch(shingles: np.ndarray) -> list[int]:
    """One bit for each slot that an odd number of shingles falls into.

    Two sketches differ in no more bits than the two sets have shingles of their own.
    """
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view("<i8").tolist()


def _paragraph_words(paragraph: str, hashes: WordHashes) -> np.ndarray:
    words = paragraph.encode("utf-8", "surrogatepass").lower().split()
    return np.array(list(map(hashes.__getitem__, words)), dtype=np.uint64)


def _with_texts(named: DataFrame, places: DataFrame) -> DataFrame:
    """Places joined to the texts of their keys.

    Places grow with the corpus, so only their keys are ever broadcast; they keep all other texts out of the shuffle.
    """
    keys = places.select("key").distinct()
    return named.join(broadcast_if_small(keys), "key", "left_semi").join(places, "key")


def _paragraph_texts(named: DataFrame, lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each wanted paragraph with its number of different shingles and their sketch."""

    @F.pandas_udf("hash long, size int, sketch array<long>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for paragraphs in batches:
            rows = []
            for paragraph in paragraphs:
                coded = _paragraph_words(paragraph, hashes)
                shingles = np.unique(_shingles(coded, SHINGLE_WORDS))
                rows.append((paragraph_hash(coded), len(shingles), shingle_sketch(shingles)))
            yield pd.DataFrame(rows, columns=["hash", "size", "sketch"])

    firsts = lines.groupBy("hash").agg(F.min(F.struct("key", "line", "n_lines")).alias("first"))
    places = materialize(wanted.join(firsts, "hash").select("hash", "first.key", "first.line", "first.n_lines"))
    paragraph = F.array_join(F.slice(F.split("text", "\n"), F.col("line") + 1, F.col("n_lines")), "\n")
    found = _with_texts(named, places).select("hash", paragraph.alias("paragraph"))
    # Another row with the same key may have another text.
    checked = found.withColumn("own", measured.asNondeterministic()("paragraph")).where("own.hash = hash")
    return materialize(
        checked.groupBy("hash").agg(
            F.first("paragraph").alias("paragraph"), F.first("own.size").alias("size"), F.first("own.sketch").alias("sketch")
        )
    )


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """(hash, common, alone, rare): how common a paragraph's shingles are, how many no other has, and the next rarest.

    Any similar paragraph has one of the latter.
    """

    @F.pandas_udf("array<long>")
    def shingled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for paragraphs in batches:
            yield pd.Series(
                [np.unique(_shingles(_paragraph_words(p, hashes), SHINGLE_WORDS)).view(np.int64) for p in paragraphs], dtype="object"
            )

    entries = texts.select("hash", "size", F.explode(shingled("paragraph")).alias("shingle"))
    # Shingles of one paragraph alone are the rarest and link nothing.
    known = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (
        entries.join(known, "shingle")
        .groupBy("hash")
        .agg(F.first("size").alias("size"), F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    )
    n_rarest = F.floor(F.col("size") * (1 - SIMILARITY) + 1e-6).cast("int") + 1
    alone = F.col("size") - F.size("shared")
    rare = F.slice("shared.shingle", F.lit(1), F.greatest(F.lit(0), n_rarest - alone))
    return ranked.select("hash", (F.col("total") / F.col("size")).alias("common"), alone.alias("alone"), rare.alias("rare"))


def _pairs_between_groups(texts: DataFrame, rare: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of paragraphs in different groups that may be similar, by their sizes and rarest shingles."""
    entries = materialize(
        rare.join(groups.withColumnRenamed("node", "hash"), "hash", "left")
        .join(texts.select("hash", "size"), "hash")
        .select("hash", F.coalesce("component", "hash").alias("component"), "size", "alone", F.posexplode("rare").alias("at", "shingle"))
        # How many of the paragraph's shingles are at least as common as this one.
        .withColumn("rest", F.col("size") - F.col("alone") - F.col("at"))
        .drop("alone", "at")
    )
    sizes = entries.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
    members = materialize(entries.join(mixed.where("groups > 1").drop("groups"), "shingle"))
    # One side of each pair lies outside the largest group of its shingle.
    others = members.where("component != largest").select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("hash", "component", "size", "rest")])
    hot = find_hot_keys(members, "shingle")
    both = hot.salt_large(members, "shingle", ["hash"]).join(hot.copy_small(others, "shingle"), ["shingle", SALT])
    near = (
        (F.col("component") != F.col("other_component"))
        & (F.least("size", "other_size") >= F.greatest("size", "other_size") * SIMILARITY - 1e-6)
        # Similar paragraphs have enough shingles left from the rarest that they share.
        & (F.least("rest", "other_rest") >= (F.col("size") + F.col("other_size")) * COMMON_SHARE - 1e-6)
    )
    return both.where(near).select(F.least("hash", "other_hash").alias("a"), F.greatest("hash", "other_hash").alias("b")).distinct()


def _likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that sizes and sketches do not rule out."""
    left, right = (texts.select(F.col("hash").alias(side), F.struct("size", "sketch").alias(f"own_{side}")) for side in "ab")
    sizes = [F.col(f"own_{side}.size") for side in "ab"]
    differing = sum(
        (F.bit_count(F.col("own_a.sketch")[at].bitwiseXOR(F.col("own_b.sketch")[at])) for at in range(SKETCH_BITS // 64)), F.lit(0)
    )
    near = (F.least(*sizes) >= F.greatest(*sizes) * SIMILARITY - 1e-6) & (differing <= (sizes[0] + sizes[1]) * APART_SHARE + 1e-6)
    return materialize(pairs.join(left, "a").join(right, "b").where(near).select("a", "b"))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose exact similarity is high enough."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype="float64")

    likely = _likely(pairs, texts)
    wanted = likely.select(F.explode(F.array("a", "b")).alias("hash")).distinct()
    read = texts.select("hash", "paragraph").join(broadcast_if_small(wanted), "hash", "left_semi")
    joined = likely.join(read.toDF("a", "left"), "a").join(read.toDF("b", "right"), "b")
    return materialize(joined.where(compared("left", "right") >= SIMILARITY).select("a", "b"))


def similar_paragraphs(named: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of similar paragraphs that connect all similar ones sharing a band."""
    entries = lines.groupBy("hash").agg(F.first("bands").alias("bands")).select("hash", F.explode("bands").alias("band"))
    sizes = entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(entries.join(sizes, "band"))
    texts = _paragraph_texts(named, lines, shared.select("hash").distinct())
    few = shared.where(F.col("members") <= PAIRWISE_MEMBERS).select("band", "hash")
    pairs = few.join(few.withColumnRenamed("hash", "b"), "band").where("hash < b").select(F.col("hash").alias("a"), "b")
    crowded = shared.where(F.col("members") > PAIRWISE_MEMBERS).select("band", "hash")
    if crowded.isEmpty():
        return _verified(pairs.distinct(), texts)
    rare = materialize(_rare_shingles(texts.join(crowded.select("hash").distinct(), "hash", "left_semi")))
    centres = crowded.join(rare, "hash").groupBy("band").agg(F.max_by("hash", F.struct("common", "hash")).alias("centre"))
    central = crowded.join(centres, "band").where("hash != centre").select(F.least("hash", "centre").alias("a"), F.greatest("hash", "centre").alias("b"))
    near = _verified(pairs.union(central).distinct(), texts)
    return near.union(_verified(_pairs_between_groups(texts, rare, connected_components(near, "a", "b")), texts))


def _repeats(units: DataFrame, group: str) -> DataFrame:
    """Units that an earlier document has too: (key, start, stop, kept_key, kept_start)."""
    firsts = materialize(
        units.groupBy(group)
        .agg(F.min(F.struct("key", "start")).alias("kept"), F.max("key").alias("last_key"), F.count("*").alias("n"))
        .where("kept.key < last_key")
        .select(group, F.col("kept.key").alias("kept_key"), F.col("kept.start").alias("kept_start"), "n")
    )
    # Units that far more documents share than a task's fair part are split over several tasks.
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fair = (firsts.agg(F.sum("n")).first()[0] or 0) / parts
    crowded = firsts.where(F.col("n") > HOT_PARTS * fair).collect()
    hot = HotKeys({row[group]: math.ceil(row["n"] / fair) for row in crowded})
    spread, copies = hot.salt_large(units, group, ["key", "start"]), hot.copy_small(firsts.drop("n"), group)
    return spread.join(copies, [group, SALT]).where("key != kept_key").select("key", "start", "stop", "kept_key", "kept_start")


def words_beside(text: str | None, places: list[dict], hashes: WordHashes) -> list[dict]:
    """The hashes of the words before and after each range of words, the nearest first."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()

    def coded(near: list[bytes]) -> bytes:
        return b"".join(hashes[word].to_bytes(8, "little") for word in near)

    return [
        {
            "start": p["start"],
            "stop": p["stop"],
            "before": coded(words[max(0, p["start"] - BESIDE_WORDS) : p["start"]][::-1]),
            "after": coded(words[p["stop"] : p["stop"] + BESIDE_WORDS]),
        }
        for p in places
    ]


def common_words(a: bytes, b: bytes) -> int:
    """How many coded words two lists begin with alike."""
    at = 0
    while at < min(len(a), len(b)) and a[at : at + 8] == b[at : at + 8]:
        at += 8
    return at // 8


def _whole_passages(named: DataFrame, blocks: DataFrame) -> DataFrame:
    """Repeated blocks joined to passages that reach as far as the kept document has the same words."""

    @F.pandas_udf("array<struct<start: int, stop: int, before: binary, after: binary>>")
    def beside(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts, places in batches:
            yield pd.Series([words_beside(t, p, hashes) for t, p in zip(texts, places)], dtype="object")

    @F.pandas_udf("int")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([common_words(x, y) for x, y in zip(a, b)], dtype="int32")

    # Blocks that overlap and lie at the same distance from those of the kept document make one run.
    shifted = blocks.groupBy("key", "kept_key", (F.col("kept_start") - F.col("start")).alias("shift")).agg(
        F.array_sort(F.collect_set("start")).alias("starts")
    )
    def far(a: Column, b: Column) -> Column:
        return F.coalesce(b - a > BLOCK_WORDS, F.lit(True))

    begins = F.filter("starts", lambda s, at: far(F.get("starts", at - 1), s))
    ends = F.filter("starts", lambda s, at: far(s, F.get("starts", at + 1)))
    runs = materialize(
        shifted.select("key", "kept_key", "shift", F.explode(F.arrays_zip(begins.alias("a"), ends.alias("b"))).alias("run"))
        .select("key", "kept_key", F.col("run.a").alias("start"), (F.col("run.b") + BLOCK_WORDS).alias("stop"), "shift")
        .withColumns({"kept_start": F.col("start") + F.col("shift"), "kept_stop": F.col("stop") + F.col("shift")})
        .withColumn("place", F.xxhash64("kept_key", "kept_start", "kept_stop"))
        .drop("shift")
    )
    kept = runs.select(F.col("kept_key").alias("key"), F.col("kept_start").alias("start"), F.col("kept_stop").alias("stop"))
    places = runs.select("key", "start", "stop").union(kept).distinct()
    listed = materialize(places.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("places")))
    # Rows with equal keys may repeat; one of them is enough.
    sides = materialize(
        _with_texts(named, listed)
        .select("key", F.explode(beside("text", "places")).alias("p"))
        .select("key", "p.*")
        .dropDuplicates(["key", "start", "stop"])
    )
    kept_sides = sides.select(
        F.col("key").alias("kept_key"),
        F.col("start").alias("kept_start"),
        F.col("stop").alias("kept_stop"),
        F.col("before").alias("kept_before"),
        F.col("after").alias("kept_after"),
        F.xxhash64("key", "start", "stop").alias("place"),
    )
    # Many documents can repeat the same place of one.
    hot = find_hot_keys(runs, "place")
    both = (
        hot.salt_large(runs, "place", ["key", "start"])
        .join(hot.copy_small(kept_sides, "place"), ["place", "kept_key", "kept_start", "kept_stop", SALT])
        .join(sides, ["key", "start", "stop"])
    )
    return both.select(
        "key",
        (F.col("start") - common("before", "kept_before")).alias("start"),
        (F.col("stop") + common("after", "kept_after")).alias("stop"),
        "kept_key",
    )


def merge_spans(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(stop, out[-1]["stop"])
        else:
            out.append({"start": start, "stop": stop})
    return out


def read_texts(named: DataFrame) -> DataFrame:
    """The blocks and paragraphs of each text of (key, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            yield units_of(batch.column("key"), batch.column("text"), hashes)

    return materialize(named.mapInArrow(read, UNITS))


def paragraphs_of(units: DataFrame) -> DataFrame:
    return units.select("key", F.explode("lines").alias("u")).select("key", "u.*")


def find_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that share passages: (key, class_id, kept_in, spans).

    ``spans`` are the parts to remove, as ranges of words, because a document
    with a smaller key has them too.
    ``kept_in`` lists the documents that keep those parts, and ``class_id`` is
    the smallest key among all documents that shared passages connect. A
    document whose passages all stay has no spans. Documents without a
    repeated passage are not listed, nor are those with a NULL key, which
    cannot be named. Rows with equal keys and texts count as one document.
    Paragraphs count from 50 words. A passage inside longer lines is always
    found from 51 words; one of 35 to 50 words is found only where a block
    happens to begin inside it. ``key`` is an integer column.
    """

    named = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    units = read_texts(named)
    blocks = units.select("key", F.explode("blocks").alias("u")).select(
        "u.hash", "key", "u.start", (F.col("u.start") + BLOCK_WORDS).alias("stop")
    )
    lines = paragraphs_of(units)
    groups = connected_components(similar_paragraphs(named, lines), "a", "b").select(F.col("node").alias("hash"), "component")
    grouped = (
        lines.select("hash", "key", "start", "stop")
        .join(groups, "hash", "left")
        .select("key", "start", "stop", F.coalesce("component", "hash").alias("paragraph"))
    )
    paragraphs = _repeats(grouped, "paragraph").drop("kept_start")
    repeats = materialize(paragraphs.union(_whole_passages(named, _repeats(blocks, "hash"))).distinct())
    classes = connected_components(repeats, "key", "kept_key")
    removed = repeats.groupBy("key").agg(
        F.array_sort(F.collect_set("kept_key")).alias("kept_in"), F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    @F.pandas_udf("array<struct<start: int, stop: int>>")
    def merged(spans: pd.Series) -> pd.Series:
        return spans.map(merge_spans)

    listed = classes.select(F.col("node").alias("key"), F.col("component").alias("class_id")).join(removed, "key", "left")
    return listed.select(
        F.col("key").alias(key),
        "class_id",
        F.coalesce("kept_in", F.array().cast("array<bigint>")).alias("kept_in"),
        merged(F.coalesce("spans", F.array().cast("array<struct<start: int, stop: int>>"))).alias("spans"),
    )


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the given ranges of words; line breaks stay where words are left."""
    out, at = [], 0
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        words = line.split()
        left = [w for n, w in enumerate(words, at) if not any(a <= n < b for a, b in spans)]
        at += len(words)
        if left or not words:
            out.append(line if len(left) == len(words) else b" ".join(left))
    return b"\n".join(out).decode("utf-8", "surrogatepass")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents that share a passage with another one, with their class and the words to remove."""
    found = find_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.withColumn("n_removed_words", words)
