"""Language-model scores of whole texts from a subword lattice.

A tokenizer's vocabulary offers many ways to cut a word into pieces. Instead of
trusting one, the model sums over all of them: a word's probability is the
total over every segmentation of the product of its pieces' probabilities,
found by a forward recursion in log space. Pieces never cross a space, so a
text's probability is the product of those of its words and of its end.

The vocabulary is an existing one and is only read. How likely each piece is
follows from how often the vocabulary's own tokenizer uses it in the training
texts, every one of which is counted. A plain word-frequency score is returned
next to the lattice score.

Word counts are the one table that grows with the corpus. Its most frequent
words, a fixed number, are broadcast, and each text adds them up where it lies;
only the rare rest of its words is joined by shuffle. Rare words are by
definition no hot keys.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.session import materialize

# Words whose values every task holds in memory.
FREQUENT_WORDS = 200_000
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def in_held_out_seventh(key: Column) -> Column:
    """True for the seventh of the documents that the model is not trained on; a NULL key trains."""
    return F.coalesce(F.crc32(key.cast("string")) % 7 == 2, F.lit(False))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(rows: DataFrame) -> DataFrame:
    """(word, trained, held): occurrences of each word in training and in held-out texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, held = Counter(), Counter()

        def flush():
            words = list(trained.keys() | held.keys())
            counts = [pa.array([c[w] for w in words], pa.int64()) for c in (trained, held)]
            trained.clear()
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *counts], ["word", "trained", "held"])

        for batch in batches:
            for text, out in zip(batch.column("text"), batch.column("held_out").to_pylist()):
                (held if out else trained).update(_words(text.as_py()))
                if len(trained) + len(held) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    partial = rows.select("text", "held_out").mapInArrow(counted, "word binary, trained long, held long")
    return partial.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("held").alias("held"))


class PieceModel:
    """Log probabilities of vocabulary pieces, and of words over all their segmentations."""

    def __init__(self, scores: dict[str, float], end: float):
        self.scores = scores
        self.end = end
        self.longest = max(map(len, scores))
        self.bytes = [scores[f"<0x{n:02X}>"] for n in range(256)]

    def word(self, word: bytes) -> float:
        """Natural log of the probability of a word, summed over all segmentations."""
        text = WORD_START + word.decode("utf-8", "surrogatepass")
        score, log, exp = self.scores.get, math.log, math.exp
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                piece = score(text[start:end])
                if piece is not None:
                    ways.append(forward[start] + piece)
            if score(text[end - 1]) is None:
                # A character outside the vocabulary is spelt in bytes.
                spelt = text[end - 1].encode("utf-8", "surrogatepass")
                ways.append(forward[end - 1] + sum(self.bytes[b] for b in spelt))
            top = max(ways)
            forward.append(top if len(ways) == 1 else top + log(sum([exp(way - top) for way in ways])))
        return forward[-1]


def fit_pieces(words: DataFrame, texts: int, vocabulary: str) -> PieceModel:
    """Weigh the vocabulary's pieces by their use in all training words.

    ``texts`` is the number of training texts, each of which ends once. The
    vocabulary's size bounds what reaches the driver. Pieces that never occur
    count as half an occurrence.
    """
    from sentencepiece import SentencePieceProcessor

    with open(vocabulary, "rb") as file:
        model = file.read()

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=model)
        uses = Counter()
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            for pieces, n in zip(tokenizer.encode(texts, num_threads=1), batch.column("trained").to_pylist()):
                for piece in pieces:
                    uses[piece] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(uses.keys()), pa.int32()), pa.array(list(uses.values()), pa.int64())], ["piece", "n"]
        )

    counted = words.where("trained > 0").select("word", "trained").mapInArrow(used, "piece int, n long")
    uses = {row.piece: row.n for row in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    tokenizer = SentencePieceProcessor(model_proto=model)
    usable = [i for i in range(tokenizer.vocab_size()) if not (tokenizer.is_control(i) or tokenizer.is_unknown(i))]
    total = sum(uses.get(i, 0) + 0.5 for i in usable) + texts + 0.5
    scores = {tokenizer.id_to_piece(i): math.log((uses.get(i, 0) + 0.5) / total) for i in usable}
    return PieceModel(scores, math.log((texts + 0.5) / total))


def _weighed(words: DataFrame, model) -> DataFrame:
    """Add each word's lattice score, as log10."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model.value
        for batch in batches:
            scores = [pieces.word(w) / math.log(10) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "lattice"])

    return words.select("word", "trained", "held").mapInArrow(scored, "word binary, trained long, held long, lattice double")


def _frequent_from(words: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach."""
    # Counts fall into few distinct sizes: two digits of each are told apart.
    total = F.col("trained") + F.col("held")
    scale = F.pow(F.lit(10), F.greatest(F.lit(0), F.length(total.cast("string")) - 2)).cast("long")
    sizes = words.groupBy((F.floor(total / scale) * scale).alias("size")).count().orderBy(F.desc("size")).collect()
    least, held = sizes[0]["size"] + 1 if sizes else 1, 0
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    return least


def score_texts(
    documents: DataFrame,
    held_out: Column,
    text: str = "text",
    vocabulary: str | None = None,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Score every text after learning from those where ``held_out`` is false.

    Adds held_out, n_tokens, n_known, train_tokens, base_score and score to
    every row, repeated rows included; columns of these names are replaced.
    Tokens are the words of a text in lower case (A-Z) and one end. Both scores
    are log10 probabilities of the whole text. A NULL or empty text has only
    its end. Without any training text, pieces are equally likely.
    """
    spark = documents.sparkSession
    added = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in documents.columns if c not in added and c != text]
    rows = documents.select(F.struct(*kept).alias("row"), F.col(text).alias("text"), held_out.alias("held_out"))

    words = materialize(count_words(rows))
    trained_texts = rows.where(~F.col("held_out")).count()
    learnt = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count(F.when(F.col("trained") > 0, 1))).first()
    train_tokens, distinct = learnt[0] + trained_texts, learnt[1] + (trained_texts > 0)
    model = fit_pieces(words, trained_texts, vocabulary or vocabulary_path())
    words = materialize(_weighed(words, spark.sparkContext.broadcast(model)))

    least = _frequent_from(words, frequent_words)
    frequent = words.where(F.col("trained") + F.col("held") >= least).toArrow()
    table = spark.sparkContext.broadcast(
        {
            word: (math.log10(count + 1), count > 0, lattice)
            for word, count, lattice in zip(*(frequent.column(c).to_pylist() for c in ("word", "trained", "lattice")))
        }
    )
    return _add_up(rows, words.where(F.col("trained") + F.col("held") < least), table).select(
        "row.*",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.lit(int(trained_texts > 0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("gain") + F.lit(math.log10(trained_texts + 1)) - F.col("n_tokens") * F.lit(math.log10(train_tokens + distinct + 1))
        ).alias("base_score"),
        (F.col("lattice") + F.lit(model.end / math.log(10))).alias("score"),
    )


def _add_up(rows: DataFrame, rare: DataFrame, table) -> DataFrame:
    """Sums over the words of each text: frequent ones from ``table``, the others by a join with ``rare``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value.get
        for batch in batches:
            sums, rest = [], []
            for text in batch.column("text"):
                counts = Counter(_words(text.as_py()))
                gain = lattice = 0.0
                seen, others = 0, []
                for word, n in counts.items():
                    value = known(word)
                    if value is None:
                        others.append((word, n))
                    else:
                        gain += n * value[0]
                        seen += n * value[1]
                        lattice += n * value[2]
                sums.append((counts.total() + 1, seen, gain, lattice))
                rest.append([{"word": word, "n": n} for word, n in others])
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            columns = [pa.array([s[at] for s in sums], kind) for at, kind in enumerate(kinds)]
            rest = pa.array(rest, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("held_out"), *columns, rest],
                ["row", "held_out", "n_tokens", "n_known", "gain", "lattice", "rest"],
            )

    kind = rows.schema["row"].dataType.simpleString()
    out = f"row {kind}, held_out boolean, n_tokens long, n_known long, gain double, lattice double"
    # Stored, so that the numbers given to rows hold when a task is run again.
    texts = materialize(
        rows.mapInArrow(summed, f"{out}, rest array<struct<word: binary, n: bigint>>").withColumn("at", F.monotonically_increasing_id())
    )
    missing = (
        texts.select("at", F.explode("rest").alias("r"))
        .select("at", "r.word", "r.n")
        .join(rare, "word")
        .groupBy("at")
        .agg(
            F.sum(F.when(F.col("trained") > 0, F.col("n")).otherwise(0)).alias("more_known"),
            F.sum(F.col("n") * F.log10(F.col("trained") + 1)).alias("more_gain"),
            F.sum(F.col("n") * F.col("lattice")).alias("more_lattice"),
        )
    )
    added = texts.drop("rest").join(missing, "at", "left")
    for name in ("known", "gain", "lattice"):
        column = f"n_{name}" if name == "known" else name
        added = added.withColumn(column, F.col(column) + F.coalesce(f"more_{name}", F.lit(0)))
    return added


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learnt from six sevenths of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score_texts(documents, in_held_out_seventh(F.col("doc_id")))
