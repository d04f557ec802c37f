"""Mix the documents of several sources to target weights.

The mix is a weighted fair queue. Every source lines its documents up in a
shuffled order that depends on the documents alone. A document's virtual
finish time is the number of words its source has served with it, divided by
the source's target; a source that is to be read more than once goes through
its line again. All documents of all sources are then range-sorted by finish
time and the queue is cut where the total budget is used up, so every source
has been served in proportion to its target.

Only ids, sources and sizes are shuffled, never texts. A source may hold most
of the rows: its running sums are computed over slices of its line.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.words import free_name, word_count
from arenaflow.operators.ordering import exclusive_running_sum
from arenaflow.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``). Sources in code
    point order, NULL last, get ``weights`` in turn and share ``share`` times
    all words. No target exceeds ``most`` times its source's size; what is cut
    off goes to the other sources by weight.

    With sources sorted by size per weight, the first k are cut off for some k.
    The level that the others reach is the largest of (budget left after k) /
    (weight left after k).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "cap", F.col("source_size") * most
    )
    line = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards, all_rows = (
        line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(0, Window.unboundedFollowing),
        line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
    budget = F.sum("source_size").over(all_rows) * share
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.max("level").over(all_rows) * F.col("weight")).alias("target")
    )


def schedule(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> tuple[DataFrame, float]:
    """Each document's first finish time, and the time at which the budget is used up.

    Returns ``doc_id, source, place, size, source_size, target, finish`` and the
    last finish time that the mix takes. ``place`` is the document's place in
    the line of its source.
    """
    line = docs.select("doc_id", "source", place(), word_count(F.col("text")).alias("size"))
    line = line.withColumns({"named": F.col("source").isNotNull(), "name": F.coalesce("source", F.lit(""))})
    served = materialize(exclusive_running_sum(line, ["named", "name"], ["place", "doc_id", "size"], "size", "served"))
    targets = source_targets(served.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    timed = served.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "s.source", "place", "size", "source_size", "target",
        F.try_divide(F.col("served") + F.col("size"), "target").alias("finish"),
    )
    passes = F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))
    copies = timed.filter("size > 0 and target > 0").select(
        "size", "finish", (F.col("source_size") / F.col("target")).alias("round"), F.explode(passes).alias("turn")
    ).select("size", (F.col("finish") + F.col("turn") * F.col("round")).alias("finish"))
    total = exclusive_running_sum(copies, [], ["finish", "size"], "size", "before")
    budget = served.agg(F.sum("size")).first()[0] or 0
    cut = total.filter(F.col("before") + F.col("size") <= math.floor(budget * share)).agg(F.max("finish")).first()[0]
    return timed, -1.0 if cut is None else cut


def place() -> Column:
    """A document's place in the shuffled line of its source."""
    return F.xxhash64("doc_id").alias("place")


def turns(cut: float, most: float) -> Column:
    """How often a document is served up to the time ``cut``."""
    once = F.col("source_size") / F.col("target")
    return sum(
        (F.coalesce(F.col("finish") + k * once <= cut, F.lit(False)).cast("int") for k in range(math.ceil(most))), F.lit(0)
    )


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """What the mix takes of each document: ``doc_id, source, size, source_size, target, taken``.

    One row per row of ``docs``. ``size`` counts words; NULL and empty texts
    have 0 and are never taken. Documents are taken whole, at most ``most``
    times. Documents without a source form one source of their own. Repeated
    rows are documents of their own. An empty table gives an empty plan.
    """
    timed, cut = schedule(docs, weights, share, most)
    return timed.select("doc_id", "source", "size", "source_size", "target", (turns(cut, most) * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes it, all columns kept.

    How often a document is served depends on its place in its source's line
    only, so the texts are filtered where they are read, by one limit per source
    and turn.
    """
    timed, cut = schedule(docs, weights, share, most)
    spot = F.struct("place", "doc_id")
    limits = timed.withColumn("_turns", turns(cut, most)).groupBy(F.col("source").alias("_source")).agg(
        *[F.max(F.when(F.col("_turns") > k, spot)).alias(f"_last{k}") for k in range(math.ceil(most))]
    )
    here = F.struct(place(), docs["doc_id"])
    taken = sum((F.coalesce(here <= limits[f"_last{k}"], F.lit(False)).cast("int") for k in range(math.ceil(most))), F.lit(0))
    repeated = docs.join(limits, docs["source"].eqNullSafe(limits["_source"])).filter(word_count(docs["text"]) > 0)
    turn = free_name(docs, "turn")
    return repeated.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), taken)).alias(turn)).drop(turn)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents, their sources weighted 5, 2 and 1 in turn, to one and a half times their words."""
    plan = mix_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
