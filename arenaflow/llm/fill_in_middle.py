"""Cut documents into a prefix, a middle and a suffix, so that a model learns to fill in the middle.

Cuts fall between lines. Where the k-th line of a document ends is looked up in
a learned index of all line ends of a slice of documents: straight segments
predict the place from the line's number within a known error, and a stored
residual makes the place exact. The index needs two bytes a line and a few
segments, whatever the length of the texts.

The marks ``<P>``, ``<S>`` and ``<M>`` stand before the three parts. A text that
holds one of them stays as it is, so :func:`restored_text` gives every text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.words import slices

MARKS = (b"<P>", b"<S>", b"<M>")
#: Bytes by which a segment's prediction may miss; residuals then fit into two bytes.
MOST_ERROR = 2048


class RankIndex:
    """The sorted places of all line ends, as error-bounded segments and one small residual for each."""

    def __init__(self, places: np.ndarray, error: int = MOST_ERROR):
        self.first, self.slope = _segments(places, error)
        self.base = places[self.first]
        self.residual = np.zeros(len(places), np.int16 if error < 2**15 - 1 else np.int64)
        ranks = np.arange(len(places))
        self.residual[:] = places - self.predicted(ranks)

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[segment] + np.rint((ranks - self.first[segment]) * self.slope[segment]).astype(np.int64)

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """The exact places of the given ranks."""
        return self.predicted(ranks) + self.residual[ranks]


def _segments(places: np.ndarray, error: int) -> tuple[np.ndarray, np.ndarray]:
    """First rank and slope of each segment.

    A segment grows as long as one line through its first point passes all others within ``error``. The slopes that
    do are an interval, which each further point can only narrow.
    """
    first, slopes, at = [], [], 0
    while at < len(places):
        least, most, end, reach = 0.0, np.inf, at + 1, 64
        while end < len(places):
            steps = np.arange(end, min(end + reach, len(places)))
            rise, run = places[steps] - places[at], steps - at
            low = np.maximum(least, np.maximum.accumulate((rise - error) / run))
            high = np.minimum(most, np.minimum.accumulate((rise + error) / run))
            open_ones = int(np.argmin(low <= high)) if not (low <= high).all() else len(steps)
            if open_ones:
                least, most, end = low[open_ones - 1], high[open_ones - 1], end + open_ones
            if open_ones < len(steps):
                break
            reach *= 2
        first.append(at)
        slopes.append(least if most == np.inf else (least + most) / 2)
        at = end
    return np.array(first, np.int64), np.array(slopes, float)


def _line_ends(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all line ends in the joined texts, each text's start included, and the rank of each text's start."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([0] + [len(t) for t in texts])
    breaks = np.flatnonzero(data == 10) + 1
    inner = breaks[~np.isin(breaks, ends)]
    owner = np.searchsorted(ends, inner, "right") - 1
    filled = np.flatnonzero(np.diff(ends))  # an empty text has a start, but no line
    places = np.concatenate([ends[:-1], inner, ends[filled + 1]])
    owners = np.concatenate([np.arange(len(texts)), owner, filled])
    order = np.lexsort((places, owners))
    return places[order], np.searchsorted(owners[order], np.arange(len(texts) + 1))


def _draws(seed: int, doc_id: object) -> tuple[int, ...]:
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return tuple(int(digits[i:i + 8], 16) for i in range(0, 32, 8))


def _cutter(seed: int, percent: int, suffix_first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            draws = [_draws(seed, i) for i in part.column("doc_id").to_pylist()]
            places, starts = _line_ends(texts)
            index = RankIndex(places)
            lines = np.diff(starts) - 1
            spots = np.array([d[:2] for d in draws], np.int64).reshape(-1, 2) % (lines + 1)[:, None]
            spots.sort(axis=1)
            cuts = index.at(starts[:-1, None] + spots) - places[starts[:-1], None]
            rows = []
            for text, n, (a, b), (_, _, whether, which) in zip(texts, lines.tolist(), cuts.tolist(), draws):
                if not text or any(m in text for m in MARKS) or whether % 100 >= percent:
                    rows.append((n, "plain", None, None, text))
                    continue
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                form = "spm" if which % 100 < suffix_first else "psm"
                parts = (b"<S>", suffix, b"<P>", prefix) if form == "spm" else (b"<P>", prefix, b"<S>", suffix)
                rows.append((n, form, len(prefix.decode()), len(middle.decode()), b"".join((*parts, b"<M>", middle))))
            columns = zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))
            n, form, before, inside, output = (pa.array(values, kind) for values, kind in columns)
            yield pa.record_batch([part.column("doc_id"), n, form, before, inside, output.cast(pa.string())],
                                  names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return cut


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output``: each document's text, rearranged.

    Of 100 documents ``percent`` are cut at two of their ``n`` + 1 line ends, drawn by ``seed`` and ``doc_id``, and
    ``suffix_first`` of these have the suffix before the prefix (form ``spm``, else ``psm``). Other texts, those
    that hold a mark and empty ones stay ``plain``, with NULL lengths. A NULL text counts as empty. Repeated rows
    give repeated results, an empty table none; other columns of ``docs`` are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _cutter(seed, percent, suffix_first),
        f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    part = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def infill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was cut, with digests of the rearranged text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
