"""Score texts by a recurrent language model that is trained on the corpus.

Word counts are taken over all training documents. The most frequent words are
the model's vocabulary. Its weights are fitted in rounds, each over another
share of the training documents, until all were used once. In a round every
task goes through its part of the share, and the tasks' weights are averaged,
weighted by their words. What is gathered therefore grows with the corpus,
while each task holds one small model.

A rare word's probability is that of the model's class of rare words times the
word's share of that class. Counts of rare words are joined, not broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.gru import Parameters, log_likelihood, new_parameters, pack, train, unpack
from arenaflow.llm.language_id import held_out
from arenaflow.llm.words import hashed_words, slices
from arenaflow.session import materialize

#: Words that the model predicts one by one, the end of a text included.
VOCABULARY = 2048
#: Into so many shares the training documents are dealt, one for each round.
ROUNDS = 4
#: Texts are scored side by side, so longer slices cost less time.
_SLICE = 12 << 20
#: Stands for the end of a text among the words' hashes.
END = 0


@dataclass
class Vocabulary:
    """The frequent words' hashes in ascending order, their numbers and counts, and the corpus totals."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    end: int
    tokens: int
    distinct: int

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], len(self.hashes))

    def log_share(self, counts: np.ndarray | float) -> np.ndarray | float:
        """log10 of the smoothed share of words seen so often."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, size=_SLICE):
        words, counts = np.unique(hashed_words(part.column("text"), lower=True)[0].view(np.int64), return_counts=True)
        yield pa.record_batch({"word": pa.array(np.append(words, END)), "n": pa.array(np.append(counts, part.num_rows))})


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word's hash, and the end of a text, occurs in ``docs``."""
    return materialize(docs.select("text").mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


def vocabulary_of(counts: DataFrame, size: int = VOCABULARY) -> Vocabulary:
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    end = counts.filter(F.col("word") == END)
    frequent = end.unionByName(counts.filter(F.col("word") != END).orderBy(F.desc("n"), "word").limit(size - 1)).collect()
    frequent = sorted(frequent or [(END, 0)], key=lambda row: (-row[1], row[0]))
    hashes = np.array([row[0] for row in frequent], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    numbers = np.arange(len(hashes))[order]
    end_number = next(i for i, row in enumerate(frequent) if row[0] == END)
    return Vocabulary(hashes[order], numbers, np.array([row[1] for row in frequent], float), end_number, tokens, distinct)


def fit(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Parameters:
    """The model after going through all of ``docs`` once, in ``rounds`` disjoint shares."""
    context = docs.sparkSession.sparkContext
    model = new_parameters(vocabulary.counts, vocabulary.tokens - vocabulary.counts.sum())
    words = context.broadcast(vocabulary)

    for turn in range(rounds):
        start = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fitted, weight = start.value, 0
            for part in slices(batches, size=_SLICE):
                hashes, rows = hashed_words(part.column("text"), lower=True)
                fitted = train(fitted, words.value.numbered(hashes), rows, words.value.end)
                weight += len(hashes) + part.num_rows
            if weight:
                total = weight * pack(fitted).astype(float)
                yield pa.record_batch({"place": pa.array(np.arange(len(total))), "total": pa.array(total), "weight": pa.array(np.full(len(total), float(weight)))})

        drawn = F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn
        parts = docs.filter(drawn & F.col("text").isNotNull()).select("text").mapInArrow(learn, "place bigint, total double, weight double")
        mean = parts.groupBy("place").agg((F.sum("total") / F.sum("weight")).alias("value")).toArrow()
        if mean.num_rows:
            flat = np.empty(mean.num_rows)
            flat[mean["place"].to_numpy()] = mean["value"].to_numpy()
            model = unpack(flat, model)
    return model


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Score ``docs`` (``doc_id, text``) by a model trained on the rows where ``learned`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one
    row per row of ``docs``. Scores are log10 probabilities of the whole text
    and its end, A-Z taken as a-z: ``base_score`` by word frequencies alone,
    ``score`` by the model. NULL and empty texts are an end alone. Without any
    training row all words are unknown and both scores rest on smoothing.
    """
    kind = dict(docs.dtypes)["doc_id"]
    training = docs.filter(learned)
    counts = word_counts(training)
    vocabulary = vocabulary_of(counts)
    model = fit(training, vocabulary)
    rare = max(0.5, vocabulary.tokens - vocabulary.counts.sum() + 0.5 * (vocabulary.distinct - len(vocabulary.counts) + 1))
    rare_share = math.log10(rare / (vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        shares = vocabulary.log_share(np.append(vocabulary.counts, 0.0))
        shares[-1] = 0.0  # rare words are added once their counts are known
        known = np.append(vocabulary.counts > 0, False)
        for part in slices(batches, size=_SLICE):
            hashes, rows = hashed_words(part.column("text"), lower=True)
            numbers = vocabulary.numbered(hashes)
            owner = np.repeat(np.arange(part.num_rows), np.diff(rows))
            total = lambda values: np.bincount(owner, values, part.num_rows)
            others = numbers == len(vocabulary.counts)
            found = log_likelihood(model, numbers, rows, vocabulary.end) / math.log(10)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_tokens": pa.array(np.diff(rows) + 1),
                "frequent_known": pa.array((total(known[numbers]) + known[vocabulary.end]).astype(np.int64)),
                "frequent_base": pa.array(total(shares[numbers]) + shares[vocabulary.end]),
                "modelled": pa.array(found - total(others) * rare_share),
                "rare": pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(total(others))).astype(np.int32)), pa.array(hashes[others].view(np.int64))
                ),
            })

    schema = f"doc_id {kind}, n_tokens bigint, frequent_known bigint, frequent_base double, modelled double, rare array<bigint>"
    scored = materialize(docs.select("doc_id", "text").mapInArrow(score, schema)).withColumn("row", F.monotonically_increasing_id())
    share = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / (vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    rare_words = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(share).alias("rare_base")
    )
    whole = scored.join(rare_words, "row", "left").fillna({"rare_known": 0, "rare_base": 0.0})
    return whole.select(
        "doc_id", "n_tokens", (F.col("frequent_known") + F.col("rare_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), (F.col("frequent_base") + F.col("rare_base")).alias("base_score"),
        (F.col("modelled") + F.col("rare_base")).alias("score"),
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability; a fifth of the documents is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", held_out(1, 5).alias("held_out"))
    scores = score_texts(docs.select(F.struct("doc_id", "held_out").alias("doc_id"), "text"), ~F.col("doc_id.held_out"))
    return scores.select("doc_id.doc_id", "doc_id.held_out", *scores.columns[1:])
