"""Remove passages of 50 words or more that an earlier document already holds.

1. Sample phrases. Of the eight-word phrases in a window of 50 words, the one
   with the smallest hash stands for it, so equal windows share their phrase.
   Phrases found in one document only are left out; the others are kept in a
   hash filter of fixed size.
2. Confirm passages. The windows that such a phrase stands for are grouped by
   their own hash, which gives the first document with each.
3. Locate. Each slice of documents gets the phrases of the passages confirmed
   for it, compiled into an Aho-Corasick automaton of its own. The documents
   are streamed through it, and around each occurrence the windows are compared
   with the confirmed ones.

No automaton outgrows its slice of documents, however many passages the corpus
repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.hash_filter import hash_filter, passes
from arenaflow.llm.words import hashed, run_starts, runs, slices, spans
from arenaflow.session import materialize

WINDOW = 50
PHRASE = 8
#: 2**26 bits, or 8 MB.
_FILTER_SIZE = 26


def _sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (n - size)], values[n - size:])


def _phrases(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, owners, phrases, all)``: where each window starts, its row, the hash of its phrase, and all phrases' hashes."""
    starts, owners = run_starts(rows, WINDOW)
    every = runs(hashes, PHRASE)
    return starts, owners, _sliding_min(every, WINDOW - PHRASE + 1)[starts] if len(starts) else every[:0], every


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, begins, ends, rows = spans(part.column("text"))
        _, owners, phrases, _ = _phrases(hashed(data, begins, ends), rows)
        first = _changes(phrases, owners)
        yield pa.record_batch({
            "phrase": pa.array(phrases[first].view(np.int64)), "doc_id": part.column("doc_id").take(pa.array(owners[first]))
        })


def _candidates(recurring):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, begins, ends, rows = spans(part.column("text"))
            hashes = hashed(data, begins, ends)
            starts, owners, phrases, every = _phrases(hashes, rows)
            keep = passes(recurring.value, phrases)
            starts, owners, phrases = starts[keep], owners[keep], phrases[keep]
            first = _changes(phrases, owners)
            # The phrase's place in its own window: elsewhere its words may belong to two rows, without a gap between them.
            at = starts[first] + every[starts[first][:, None] + np.arange(WINDOW - PHRASE + 1)].argmin(axis=1) if len(first) else first
            words = [b" ".join(data[begins[i]:ends[i + PHRASE - 1]].tobytes().split()) for i in at]
            windows = runs(hashes, WINDOW)[starts] if len(starts) else phrases
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(pa.array(owners[first])), "phrase": pa.array(words, pa.binary()),
                "windows": pa.ListArray.from_arrays(
                    pa.array(np.append(first, len(starts)), pa.int32()), pa.array(windows.view(np.int64))
                ),
            })

    return run


def _automaton(phrases: set[bytes]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for phrase in phrases:
        out.add_word(f" {phrase.decode('latin-1')} ", True)  # one character per byte
    out.make_automaton()
    return out


def repeated_words(words: list[bytes], hashes: np.ndarray, automaton: ahocorasick.Automaton, confirmed: np.ndarray) -> np.ndarray:
    """Which words of a document lie in a confirmed window around an occurrence of a phrase."""
    text = f" {b' '.join(words).decode('latin-1')} "
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    found = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    last = np.searchsorted(ends, found)  # the last word of each occurrence
    near = np.zeros(len(words) + 1, np.int64)
    np.add.at(near, np.maximum(last - WINDOW + 1, 0), 1)
    np.add.at(near, last - PHRASE + 2, -1)
    starts = np.flatnonzero(np.cumsum(near[:max(0, len(words) - WINDOW + 1)]) > 0)
    starts = starts[np.isin(runs(hashes, WINDOW)[starts], confirmed)] if len(starts) else starts
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1) if len(starts) else None
    return np.cumsum(covered[:-1]) > 0


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        phrases = part.column("phrases").to_pylist()
        automaton = _automaton({p for held in phrases if held for p in held})
        data, begins, ends, rows = spans(part.column("text"))
        hashes = hashed(data, begins, ends)
        removed, kept = [], []
        for i, (text, windows) in enumerate(zip(part.column("text"), part.column("windows"))):
            words = (text.as_py() or "").encode().split()
            if windows.is_valid:
                gone = repeated_words(words, hashes[rows[i]:rows[i + 1]], automaton, windows.values.to_numpy().view(np.uint64))
                removed.append(int(gone.sum()))
                words = [w for w, out in zip(words, gone) if not out]
            else:
                removed.append(0)
            kept.append(b" ".join(words))
        yield pa.record_batch({
            "doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(rows)), "n_removed": pa.array(removed, pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        })


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: one row per row of ``docs`` (``doc_id, text``).

    A word goes if it lies in 50 consecutive words that also stand in a document
    with a smaller ``doc_id``, as the texts were before any removal. ``kept`` has
    the other words joined by single spaces. Words are compared unchanged. NULL
    and empty texts have no words. Rows with the same id do not count as earlier
    than each other; rows without id lose nothing and take nothing away.
    """
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", "text")
    known = texts.filter("doc_id is not null and text is not null")
    sampled = known.mapInArrow(_sample, f"phrase bigint, doc_id {kind}").groupBy("phrase").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    ).filter("first < last")
    recurring = hash_filter(sampled, "phrase", _FILTER_SIZE)
    candidates = materialize(known.mapInArrow(_candidates(recurring), f"doc_id {kind}, phrase binary, windows array<bigint>"))
    windows = candidates.select("doc_id", F.explode("windows").alias("window"))
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    confirmed = windows.join(firsts, "window").filter("doc_id > first").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    phrases = candidates.groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    passages = confirmed.join(phrases, "doc_id")
    return texts.join(passages, "doc_id", "left").mapInArrow(_locate, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    left = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
