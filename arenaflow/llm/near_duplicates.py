"""Find near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles, A-Z taken as a-z. One pass
over the texts takes 128 minima of each set. Groups of four minima are the
keys of 32 bands, and the low four bits of every minimum are packed into a
64-byte signature.

Documents with the same set are one class, and only a class's first document
goes on. Within a band's bucket every document is compared with the first one,
so a bucket of n alike documents costs n pairs. Documents of a bucket that are
then still in different components are compared when they share one of their
rarest shingles. Sets similar enough always do, while documents that have only
a common passage or template do not, so many of these in one bucket make few
pairs. A pair goes through two filters: the similarity estimated from the
signatures, corrected for bits that agree by chance, and then the full sets.

At similarity 0.75, a pair shares no bucket with a probability of 5e-6, and is
estimated five standard deviations too low with one of 3e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.words import hashed_words, mix, run_starts, runs, slices
from arenaflow.operators.components import connected_components
from arenaflow.session import materialize

SHINGLE = 5
THRESHOLD = 75  # per cent
BANDS, ROWS, BITS = 32, 4, 4
_RANDOM = np.random.default_rng(20240501)
_TIMES = _RANDOM.integers(0, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
_PLUS = _RANDOM.integers(0, 2**32, BANDS * ROWS, np.uint32)
#: The estimate's standard deviation at the threshold is 0.04.
_SLACK = 0.2


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, rows)``: each text's distinct shingles in ascending order, and where each row's start.

    A text with fewer words is one shingle, a text without words has none.
    """
    words, rows = hashed_words(texts, lower=True)
    at, owners = run_starts(rows, size)
    found, held = [runs(words, size)[at]], [owners]
    counts = np.diff(rows)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        found.append(runs(words, n)[rows[short]])
        held.append(short)
    hashes, owners = np.concatenate(found), np.concatenate(held)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[first], np.searchsorted(owners[first], np.arange(len(counts) + 1))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        hashes, rows = shingle_sets(part.column("text"))
        sizes = np.diff(rows)
        full = np.flatnonzero(sizes)
        starts = rows[:-1][full]
        minima = np.empty((BANDS * ROWS, len(full)), np.uint32)
        if len(full):
            low = (hashes >> np.uint64(32)).astype(np.uint32)
            for i in range(BANDS * ROWS):
                minima[i] = np.minimum.reduceat(low * _TIMES[i] + _PLUS[i], starts)
            totals = [np.add.reduceat(mix(hashes, np.uint64(k)), starts) for k in (1, 2)]
        else:
            totals = [np.zeros(0, np.uint64)] * 2
        keys = np.empty((len(full), BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(len(full), band, np.uint64)
            for row in minima[band * ROWS:(band + 1) * ROWS]:
                key = mix(key, row.astype(np.uint64))
            keys[:, band] = key
        bits = (mix(minima.astype(np.uint64), np.uint64(3)) & np.uint64(2**BITS - 1)).astype(np.uint8)
        packed = (bits[0::2] | bits[1::2] << BITS).T.copy()
        where = np.full(len(sizes), -1)
        where[full] = np.arange(len(full))
        pick = pa.array(where, mask=where < 0)
        yield pa.record_batch({
            "doc_id": part.column("doc_id"),
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_a": pa.array(totals[0].view(np.int64)).take(pick),
            "set_b": pa.array(totals[1].view(np.int64)).take(pick),
            "bands": pa.ListArray.from_arrays(
                pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.view(np.int64).ravel())
            ).take(pick),
            "bits": pa.array([row.tobytes() for row in packed], pa.binary()).take(pick),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        hashes, rows = shingle_sets(part.column("text"))
        yield pa.record_batch({
            "doc_id": part.column("doc_id"),
            "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(rows, rows[1:])], pa.binary()),
        })


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "shingles"):
        sets = [np.frombuffer(v.as_buffer(), np.int64) for v in part.column("shingles")]
        owners = np.repeat(np.arange(len(sets)), [len(v) for v in sets])
        yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(owners)), "shingle": pa.array(np.concatenate(sets))})


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures let their sets be similar enough."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("bits_a", "bits_b"))
        off = a ^ b
        off |= off >> 1
        off |= off >> 2
        differ = np.bitwise_count(off & 0x11).sum(axis=1)
        chance = 2.0**-BITS
        similarity = (1 - differ / (BANDS * ROWS) - chance) / (1 - chance)
        yield batch.select(["a", "b"]).filter(pa.array(similarity >= THRESHOLD / 100 - _SLACK))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= THRESHOLD * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, heads: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda table, value, end: table.select(F.col("doc_id").alias(end), F.col(value[0]).alias(f"{value[1]}_{end}"))
    kind = {c: dict(heads.dtypes)["doc_id"] for c in "ab"}
    schema = f"a {kind['a']}, b {kind['b']}"
    signed = pairs.distinct().join(side(heads, ("bits", "bits"), "a"), "a").join(side(heads, ("bits", "bits"), "b"), "b")
    alike = signed.mapInArrow(_alike, schema)
    full = alike.join(side(sets, ("shingles", "set"), "a"), "a").join(side(sets, ("shingles", "set"), "b"), "b")
    return materialize(full.mapInArrow(_linked, schema))


def _sharing_rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ``nodes`` (``doc_id, n_shingles, component``) of different components that may be similar enough.

    Each set is put in order of how many sets hold a shingle. The first shingle
    that two similar sets share then lies near the start of both, as all that
    they share follows it: within the first seventh of two sets of one size,
    and within the first quarter of a set larger than the other.
    """
    kind = dict(nodes.dtypes)["doc_id"]
    members = sets.join(nodes.select("doc_id"), "doc_id", "left_semi").mapInArrow(_members, f"doc_id {kind}, shingle bigint")
    held = members.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    from_end = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("held"), F.desc("shingle")))
    placed = members.join(held, "shingle").withColumn("from_end", from_end).join(nodes, "doc_id")
    placed = placed.withColumn("before", F.col("n_shingles") - F.col("from_end"))
    rare = materialize(
        placed.filter(f"100 * before <= {100 - THRESHOLD} * n_shingles").select("shingle", "doc_id", "n_shingles", "component", "from_end")
    )
    split = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    rare = rare.join(split.select("shingle"), "shingle")
    one, other = (
        rare.select("shingle", F.col("doc_id").alias(c), F.col("component").alias(f"in_{c}"), F.col("n_shingles").alias(f"n_{c}"), F.col("from_end").alias(f"from_{c}"))
        for c in "ab"
    )
    return one.join(other, "shingle").filter(
        f"a < b and in_a != in_b and {100 + THRESHOLD} * least(from_a, from_b) >= {THRESHOLD} * (n_a + n_b)"
    ).select("a", "b")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: one row per row of ``docs`` (``doc_id, text``).

    Documents are linked when their shingle sets have a similarity of 0.75 or
    more; ``component_id`` is the smallest ``doc_id`` that links lead to, and a
    document is kept when that is its own. Documents without words are linked
    with nothing. Repeated rows share a class, so all copies of a kept row are
    kept. A row without ``doc_id`` is linked with nothing, has no
    ``component_id`` and is kept. An empty table gives an empty result.
    """
    kind = dict(docs.dtypes)["doc_id"]
    sketches = materialize(docs.select("doc_id", "text").mapInArrow(
        _sketch, f"doc_id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bits binary"
    ))
    known = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("head"))
    heads = known.join(classes.select(F.col("head").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "left_semi")

    entries = heads.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    firsts = entries.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    shared = materialize(entries.join(firsts.select("bucket", "first"), "bucket"))
    sets = materialize(
        docs.select("doc_id", "text").join(shared.select("doc_id").distinct(), "doc_id").mapInArrow(_sets, f"doc_id {kind}, shingles binary")
    )
    signatures = heads.select("doc_id", "bits").dropDuplicates(["doc_id"])
    sets = sets.dropDuplicates(["doc_id"])

    to_first = shared.filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    links = _links(to_first, signatures, sets)
    reached = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = shared.join(reached, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    apart = placed.join(split.select("bucket"), "bucket").filter("doc_id != first")
    nodes = materialize(apart.select("doc_id", "n_shingles", "component").dropDuplicates(["doc_id"]))
    across = _sharing_rare_shingles(nodes, sets)
    links = links.unionByName(_links(across, signatures, sets))

    joined = connected_components(links)
    members = sketches.join(classes, ["set_a", "set_b"], "left").join(joined, F.col("head") == F.col("node"), "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "head"))
    return members.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, all columns kept."""
    dropped = near_duplicate_classes(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it is the one to keep."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
