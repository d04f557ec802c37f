"""Find documents that hold benchmark items, by greedy string tiling.

Tokens are runs of letters and digits, A-Z taken as a-z. Documents and items
are joined on shared seeds: the hashes of five consecutive tokens, taken at
every position as in the Karp-Rabin search. The matches of a document and an
item are the runs of seeds that follow each other in both. The longest match
is marked again and again, without overlap in either text, until none of five
tokens is left. An item whose marked tokens make up half of it or more is
leaked, in whatever order its passages stand in the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arenaflow.llm.hash_filter import hash_filter, passes
from arenaflow.llm.words import PUNCTUATION, hashed_words, run_starts, runs, slices

SEED = 5
COVERAGE = 0.5
#: 2**24 bits, or 2 MB, keep nearly all seeds of other texts out of the join.
_FILTER_SIZE = 24


def _seeds(key: str, allowed=None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens, rows = hashed_words(part.column("text"), lower=True, gaps=PUNCTUATION)
            at, owners = run_starts(rows, SEED)
            seeds = runs(tokens, SEED)[at]
            if allowed is not None:
                keep = passes(allowed.value, seeds)
                at, owners, seeds = at[keep], owners[keep], seeds[keep]
            yield pa.record_batch({
                key: part.column(key).take(pa.array(owners)),
                "seed": pa.array(seeds.view(np.int64)),
                f"{key}_at": pa.array(at - rows[owners]),
                f"{key}_tokens": pa.array(np.diff(rows)[owners]),
            })

    return run


def tile(doc_at: np.ndarray, item_at: np.ndarray, size: int = SEED) -> int:
    """Tokens of an item marked by greedy string tiling, from the positions of the seeds it shares with a document."""
    order = np.lexsort((item_at, item_at - doc_at))
    doc_at, item_at = doc_at[order], item_at[order]
    new = np.ones(len(doc_at), bool)
    new[1:] = (np.diff(item_at) != 1) | (np.diff(doc_at) != 1)
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(doc_at))) + size - 1
    matches = [(-int(n), int(i), int(d)) for n, i, d in zip(lengths, item_at[first], doc_at[first])]
    heapq.heapify(matches)
    in_item, in_doc = set(), set()
    while matches:
        length, item, doc = heapq.heappop(matches)
        free = [k for k in range(-length) if item + k not in in_item and doc + k not in in_doc]
        if len(free) == -length:
            in_item.update(range(item, item - length))
            in_doc.update(range(doc, doc - length))
            continue
        for run in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1) if free else ():
            if len(run) >= size:
                heapq.heappush(matches, (-len(run), item + int(run[0]), doc + int(run[0])))
    return len(in_item)


@F.pandas_udf(LongType())
def _marked(matches: pd.Series) -> pd.Series:
    return pd.Series([tile(*(np.array([m[c] for m in row]) for c in ("d", "i"))) for row in matches], dtype="int64")


def benchmark_leaks(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, item_tokens, covered, coverage``: one row per document and item it holds.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``. ``covered``
    counts the item's marked tokens. NULL and empty texts, and items of fewer
    than five tokens, match nothing. Documents that repeat an id count as one
    text holding the matches of all. Of items that repeat an id, every text is
    looked for, and the one covered best is returned.
    """
    kinds = dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    named = items.filter("item_id is not null").select(F.struct("item_id", F.xxhash64("text").alias("text")).alias("item"), "text")
    wanted = named.dropDuplicates(["item"]).mapInArrow(
        _seeds("item"), f"item struct<item_id:{kinds[1]},text:bigint>, seed bigint, item_at bigint, item_tokens bigint"
    )
    allowed = hash_filter(wanted, "seed", _FILTER_SIZE)
    found = docs.select("doc_id", "text").filter("text is not null").mapInArrow(
        _seeds("doc_id", allowed), f"doc_id {kinds[0]}, seed bigint, doc_id_at bigint, doc_id_tokens bigint"
    )
    pairs = found.join(wanted, "seed").groupBy("doc_id", "item").agg(
        F.first("item_tokens").alias("item_tokens"),
        F.collect_set(F.struct(F.col("doc_id_at").alias("d"), F.col("item_at").alias("i"))).alias("matches"),
    )
    places = F.size(F.array_distinct(F.col("matches.i")))
    enough = pairs.filter(places * SEED >= F.col("item_tokens") * coverage)
    marked = enough.withColumn("covered", _marked("matches")).withColumn("coverage", F.col("covered") / F.col("item_tokens"))
    best = F.max(F.struct("coverage", "covered", "item_tokens")).alias("best")
    return marked.filter(F.col("coverage") >= coverage).groupBy("doc_id", "item.item_id").agg(best).select(
        "doc_id", "item_id", "best.item_tokens", "best.covered", "best.coverage"
    )


def drop_leaks(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold an item, all columns kept; rows without ``doc_id`` stay."""
    leaked = benchmark_leaks(docs, items, coverage).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the items they hold."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, items)
