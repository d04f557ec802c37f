"""Words of text columns, as 64-bit hashes held in flat numpy arrays.

A word is a maximal run of bytes that are not ASCII white space (space and
the control characters 9 to 13). Arrow hands a column's texts over as one
buffer of UTF-8 bytes, so all rows of a slice are hashed together without a
Python loop over rows or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The same white space, for Spark's and Python's regular expressions.
GAP_PATTERN = r"[\x20\x09-\x0D]+"
#: Texts are worked on in slices of about this many bytes, to bound a task's memory.
SLICE_BYTES = 4 << 20

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
#: Everything but ASCII letters, digits and bytes of other scripts.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def word_array(text: Column) -> Column:
    """The words of a text column as an array; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP_PATTERN), "")


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("bigint")


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Hash of the ordered pair (a, b), elementwise."""
    h = (a ^ (a >> _SHIFT)) * _FACTOR + b
    h ^= h >> _SHIFT
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``size`` bytes of ``column``; a row is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        if not pa.types.is_binary(texts.type):
            texts = texts.fill_null("").cast(pa.large_string())
        lengths = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(lengths.buffers()[1], np.int64, len(lengths) + 1, 8 * lengths.offset)
        group = (ends[1:] - ends[0]) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # Python workers live on after their task


def spans(texts: pa.Array, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes, starts, ends, rows)``: the column's bytes, where each word starts and ends in them, and the
    number of the first word of each row (one more entry than rows). NULL counts as an empty text."""
    plain = pa.array(texts.fill_null(""), type=pa.large_string()) if not isinstance(texts, pa.ChunkedArray) else texts.combine_chunks()
    plain = plain.cast(pa.large_string())
    offsets = np.frombuffer(plain.buffers()[1], np.int64, len(plain) + 1, 8 * plain.offset)
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)  # room to read eight bytes at any word
    if size:
        data[:size] = np.frombuffer(plain.buffers()[2], np.uint8, size, int(offsets[0]))
    offsets = offsets - offsets[0]
    word = ~gaps[data[:size]]
    before = np.empty(size, bool)
    before[1:] = word[:-1]
    if size:
        before[0] = False
        inner = offsets[:-1][offsets[:-1] < size]
        before[inner] = False  # words end where a row ends
    starts = np.flatnonzero(word & ~before)
    after = np.empty(size, bool)
    after[:-1] = word[1:]
    if size:
        after[-1] = False
        last = offsets[1:][offsets[1:] > 0] - 1
        after[last] = False
    ends = np.flatnonzero(word & ~after) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
    if lower:
        data = _LOWER[data]
    eight = np.lib.stride_tricks.as_strided(data[:8].view("<u8"), (len(data) - 7,), (1,)) if len(data) >= 8 else np.zeros(1, np.uint64)
    length = ends - starts
    out = mix(length.astype(np.uint64), np.uint64(1))
    rest, at = np.arange(len(starts)), starts
    left = length
    while len(rest):
        part = eight[at] & _MASKS[np.minimum(left, 8)]
        out[rest] = mix(out[rest], part)
        more = left > 8
        rest, at, left = rest[more], at[more] + 8, left[more] - 8
    return out


def hashed_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, rows)``: the hash of every word of a text column, and where each row's words start."""
    data, starts, ends, rows = spans(texts, gaps)
    return hashed(data, starts, ends, lower), rows


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words, without regard to rows.

    Runs of 1, 2, 4, ... words are joined pairwise, so the work grows with log n.
    """
    total = len(hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, size = None, 0, hashes, 1
    while True:
        if n & size:
            part = power[done:done + total]
            out = part if out is None else mix(out, part)
            done += size
        if done == n:
            return out if n > 1 else out.copy()
        power = mix(power[:-size], power[size:])
        size *= 2


def run_starts(rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, owners)``: the positions at which a run of ``n`` words lies within one row, and its row."""
    counts = np.maximum(np.diff(rows) - n + 1, 0)
    owners = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(owners)) - np.repeat(first - rows[:-1], counts), owners
