"""Compare the sources of each language by the words they use, term by term and source by source.

Terms are numbered within their language. A source's counts are held as bitmaps:
for every count that occurs in it, the set of terms it uses that often. What
two sources have in common is the number of terms in the intersection of two
such sets, found by AND and a count of bits, and the divergence is the sum over
these cells. Terms that a source never uses are the complement of its sets.

The bitmaps are cut into words of 64 terms. Within one word a source has at most
64 different counts, so the work grows with the number of terms, even where every
term has a count of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.shared_files import new_shared_dir
from arenaflow.llm.words import hashed, slices, spans
from arenaflow.operators.ordering import exclusive_running_sum
from arenaflow.session import write_table

#: Documents of a language that a term must occur in.
LEAST_DOCS = 3
MOST_TERMS = 200
#: What the probabilities of a group's terms add up to, about.
SCALE = 1_000_000_000
#: Bitmap words that one task compares at a time.
WORDS_AT_ONCE = 256
_CELLS_AT_ONCE = 4_000_000
_COUNTS = "lang string, source string, term string, n bigint, docs bigint"
#: Terms are runs of ASCII letters and of bytes above ASCII.
_GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences, and documents with one, of each term of each group in a slice of documents."""
    for part in slices(batches, size=8 << 20):
        data, starts, ends, rows = spans(part.column("text"), _GAPS)
        if not len(starts):
            continue
        _, first, term = np.unique(hashed(data, starts, ends, lower=True), return_index=True, return_inverse=True)
        names = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
        groups: dict[tuple, int] = {}
        group = np.array([groups.setdefault((r["lang"], r["source"]), len(groups)) for r in names.to_pylist()])
        doc = np.repeat(np.arange(part.num_rows), np.diff(rows))
        pair, n = np.unique(doc * len(first) + term, return_counts=True)
        order = np.argsort(group[pair // len(first)] * len(first) + pair % len(first), kind="stable")
        key = (group[pair // len(first)] * len(first) + pair % len(first))[order]
        heads = np.flatnonzero(np.diff(key, prepend=-1))
        text = data.tobytes().translate(_LOWER)
        terms = pa.array([text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()).cast(pa.string())
        langs, sources = (pa.array(side, pa.string()) for side in zip(*groups))
        owner = pa.array(key[heads] // len(first))
        yield pa.record_batch([
            langs.take(owner), sources.take(owner), terms.take(pa.array(key[heads] % len(first))),
            pa.array(np.add.reduceat(n[order], heads)), pa.array(np.diff(heads, append=len(key))),
        ], names=["lang", "source", "term", "n", "docs"])


def _share(count: str, total: str) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), in decimals, which counts of any size fit in."""
    whole = lambda x: f"cast({x} as decimal(18,0))"
    return F.expr(f"1 + ({whole(SCALE)} * {whole(f'{count} + 1')}) div {whole(f'{total} + terms')}")


def _compare(table: pa.Table) -> pa.Table:
    """Divergence of every two sources over the bitmap words in ``table``.

    Rows without a word name a source, with its share for terms it does not use.
    """
    lang, source = table["lang"][0].as_py(), table["source"].combine_chunks().dictionary_encode()
    names, source = source.dictionary, source.indices.to_numpy()
    place, share = table["place"].fill_null(-1).to_numpy(), table["share"].fill_null(1).to_numpy()
    bits, terms = table["bits"].fill_null(0).to_numpy().view(np.uint64), table["terms"][0].as_py()
    unused = np.ones(len(names), np.int64)
    unused[source[place < 0]] = share[place < 0]
    order = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[order], np.unique(place[place >= 0]), "left").tolist() + [len(order)]
    total = np.zeros(len(names) ** 2, np.int64)
    for a, b in zip(bounds, bounds[1:]):
        here = order[a:b]
        used = np.zeros(len(names), np.uint64)
        np.bitwise_or.at(used, source[here], bits[here])
        valid = np.uint64(2 ** min(64, terms - 64 * int(place[here[0]])) - 1)
        word = np.concatenate([bits[here], ~used & valid])
        owner = np.concatenate([source[here], np.arange(len(names))])
        p = np.concatenate([share[here], unused])
        step = max(1, _CELLS_AT_ONCE // len(word))
        for at in range(0, len(word), step):
            joint = np.bitwise_count(word[at:at + step, None] & word[None, :])
            i, j = np.nonzero(joint)
            away = p[i + at] - p[j]
            np.add.at(total, owner[i + at] * len(names) + owner[j], away * away // p[j] * joint[i, j])
    i, j = np.divmod(np.arange(len(total)), len(names))
    i, j, total = i[i != j], j[i != j], total[i != j]
    return pa.table({"lang": pa.array([lang] * len(i), pa.string()), "source": names.take(pa.array(i)),
                     "item": names.take(pa.array(j)), "value": pa.array(total)})


def compare_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS) -> DataFrame:
    """How far each source of a language is from the others, and the terms that set it apart.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row for every other source of the language,
    part ``term`` the ``most_terms`` terms that the source uses more than its language does. Terms found in fewer than
    ``least_docs`` documents of a language are left out. ``value`` is the sum (for a term, the summand) of
    (p - q)^2 / q, rounded down, with the smoothed shares p of the source and q of the other side. Ranks go by
    value, then item.

    A NULL language, source or text counts as empty. Sources without terms are compared too, at value 0 if their
    language has none. Repeated rows count as documents of their own; an empty table gives no rows; other columns are
    not read.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).alias("text"))
    folder = new_shared_dir(docs.sparkSession, "term-counts")
    counts = named.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = write_table(counts, f"{folder}/all")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs)
    # By falling counts, so that the terms of one bitmap word have few different ones.
    numbered = exclusive_running_sum(kept.withColumn("one", F.lit(1)), ["lang"], [-F.col("lang_n"), "term"], "one", "id")
    used = write_table(counts.drop("docs").join(numbered.select("lang", "term", "lang_n", "id"), ["lang", "term"]), f"{folder}/kept")
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = write_table(
        named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"]), f"{folder}/groups"
    )
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))

    away = F.expr("(share - lang_share) * (share - lang_share) div lang_share")
    terms = shares.withColumn("lang_share", _share("lang_n", "lang_total")).filter("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), away.alias("value")
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(by_value)
    best = terms.withColumn("rank", ranked).filter(F.col("rank") <= most_terms)

    place = F.expr("id div 64")
    levels = shares.groupBy("lang", "source", "terms", "share", place.alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(id % 64 as int))")).alias("bits")
    ).withColumn("bundle", F.expr(f"place div {WORDS_AT_ONCE}"))
    bundles = F.expr(f"sequence(0L, greatest(terms - 1, 0L) div {64 * WORDS_AT_ONCE})")
    unused = groups.select(
        "lang", "source", "terms", F.when(F.col("terms") > 0, _share("0", "total")).alias("share"),
        F.lit(None).cast("bigint").alias("place"), F.lit(None).cast("bigint").alias("bits"), F.explode(bundles).alias("bundle"),
    )
    cells = levels.unionByName(unused).groupBy("lang", "bundle").applyInArrow(_compare, "lang string, source string, item string, value bigint")
    pairs = cells.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.alias("rank"))
    return pairs.unionByName(best)


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and each source's 200 most telling terms."""
    return compare_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
