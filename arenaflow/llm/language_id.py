"""Tell the language of texts by their words, and by ever shorter character runs where words are unknown.

The model holds, for each language, the log frequency of its most frequent
words and of the character n-grams in them. A known word adds its log
frequencies to the languages' scores. An unknown word takes the mean of its
longest known n-grams instead.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.words import free_name, slices

#: Labelled documents the model is fitted on, about; they are drawn by a hash of their id.
LABELLED = 20_000
#: Fewest labelled documents drawn of each language, where it has as many.
OF_EACH = 500
#: Words the model knows of each language.
VOCABULARY = 20_000
LONGEST = 5
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED = 200_000


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    word_scores: np.ndarray
    gram_scores: np.ndarray


def _log_frequency(counts: dict[str, np.ndarray], n: int) -> tuple[dict[str, int], np.ndarray]:
    table = np.array(list(counts.values()), float).reshape(len(counts), n) + 0.5
    return {key: i for i, key in enumerate(counts)}, np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        counts: dict[str, Counter] = defaultdict(Counter)
        for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
            counts[lang].update(_WORD.findall(text.lower()))
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.string(), pa.int64()))] if rows else [
            pa.array([], k) for k in (pa.string(), pa.string(), pa.int64())
        ], names=["lang", "word", "n"])


def fit_language_model(labelled: DataFrame, sample: int = LABELLED, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id, text, lang``); rows without text or language are left out.

    About ``sample`` documents are read, or more where a language would have
    fewer than ``OF_EACH`` among them, and ``vocabulary`` words kept per
    language, so the model's size does not grow with the corpus.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = sample / max(1, sum(sizes.values()))
    shares = [(lang, float(max(share, OF_EACH / n))) for lang, n in sizes.items()]
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / F.lit(2.0**63)
    of_lang = labelled.sparkSession.createDataFrame(shares, "lang string, share double")
    drawn = labelled.join(F.broadcast(of_lang), "lang").filter(place < F.col("share"))
    counts = drawn.mapInArrow(_count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # The best of each slice first, so that the last step sees a bounded number of words, however many there are.
    for slice_of in ([F.xxhash64("word") % 16], []):
        best = Window.partitionBy("lang", *slice_of).orderBy(F.desc("n"), "word")
        counts = counts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= vocabulary).drop("rank")
    rows = counts.collect()
    languages = sorted({r.lang for r in rows})
    place = {lang: i for i, lang in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for r in sorted(rows):
        words[r.word][place[r.lang]] += r.n
        for size in range(1, LONGEST + 1):
            for i in range(len(r.word) - size + 1):
                grams[r.word[i:i + size]][place[r.lang]] += r.n
    return LanguageModel(languages, *(x for pair in zip(_log_frequency(words, len(languages)), _log_frequency(grams, len(languages))) for x in pair))


class _Scores(dict):
    """Rows of the score table by word; unknown words get theirs when first asked for."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model = model
        self.table = np.concatenate([model.word_scores, np.zeros((_REMEMBERED, len(model.languages)), np.float32)])

    def __missing__(self, word: str) -> int:
        row = len(self)
        self.table[row] = self.backed_off(word)
        self[word] = row
        return row

    def backed_off(self, word: str) -> np.ndarray | float:
        for size in range(min(LONGEST, len(word)), 0, -1):
            known = [g for i in range(len(word) - size + 1) if (g := self.model.grams.get(word[i:i + size])) is not None]
            if known:
                return self.model.gram_scores[known].mean(axis=0)
        return 0.0

    def of(self, words: list[str]) -> np.ndarray:
        counts = Counter(words)
        if len(self) + len(counts) > len(self.table):  # forget what was worked out for earlier texts
            self.clear()
            self.update(self.model.words)
        if len(counts) > _REMEMBERED:
            return sum(n * (self.table[self[w]] if w in self.model.words else self.backed_off(w)) for w, n in counts.items())
        rows = np.fromiter(map(self.__getitem__, counts), np.int64, len(counts))
        return np.fromiter(counts.values(), float, len(counts)) @ self.table[rows]


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct ``lang, score`` for each text: its most likely language, and that language's share of the likelihood.

    ``lang`` is ``und`` and ``score`` 0 where the text is NULL or has no letter,
    or where the model knows no language. Of equal languages the first in code
    point order is taken.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def tell(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _Scores(shared.value)
        languages = shared.value.languages
        for series in texts:
            found = []
            for value in series:
                words = _WORD.findall(value.lower()) if value else []
                if not languages or not any(c.isalpha() for w in words for c in w):
                    found.append((UNDETERMINED, 0.0))
                    continue
                total = scores.of(words)
                best = int(np.argmax(total))
                found.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return tell(text)


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """``docs`` whose language can be told with a score of ``least`` or more, all columns kept.

    NULL texts and those without letters go; repeated rows stay or go alike.
    """
    name = free_name(docs, "told")
    told = docs.withColumn(name, language_of(docs["text"], model))
    return told.filter(F.col(name)["lang"] != UNDETERMINED).filter(F.col(name)["score"] >= least).drop(name)


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from; rows without ``doc_id`` count as ``''``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.filter(~held_out(2, 4)))
    told = docs.select("doc_id", held_out(2, 4).alias("held_out"), language_of(docs["text"], model).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"))
