"""Delete runs of lines that stand earlier in the corpus, of one line or more.

The suffixes of all documents, each from one of its lines to the end, are ranked
by prefix doubling: ranks by the first 1, 2, 4, ... lines, each from the ranks
of two halves, until no rank repeats. Suffixes of equal rank are an interval
with a common prefix. All but the earliest of them begin a later copy of a run.
A run whose length is no power of two is made up of two that overlap.

Blank lines stand everywhere, so one goes only as part of a run that begins with
text. It is compared by the last line with text and its distance from it.

Only suffixes whose rank repeats are ranked further. What is shuffled are
hashes, not lines, and the places of a very frequent rank are reduced before the
shuffle. Ranks are only asked whether they are equal, so hashes serve as ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.words import free_name
from arenaflow.session import materialize

_SPACES = " \t\r\x0b\x0c"
#: Line breaks before a line with text.
_BREAK = rf"\n(?=[{_SPACES}]*+[^{_SPACES}\n])"


def line_ranks(text: Column) -> Column:
    """What each line is compared by, as an array; NULL for blank lines before any text."""
    blocks = F.transform(F.split(text, _BREAK), lambda block: F.split(block, "\n"))  # a line with text and the blank ones after it
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        block, lambda _, at: F.when(F.btrim(block[0], F.lit(_SPACES)) != "", F.xxhash64(block[0], at))
    )))


def tied_suffixes(suffixes: DataFrame) -> DataFrame:
    """Suffixes (``doc_id, text_digest, line, rank``) whose rank repeats, and whether each is a later ``copy``."""
    place = F.struct("doc_id", "line")
    # Stored, so that the join can split the suffixes of a very frequent rank among tasks.
    intervals = materialize(suffixes.groupBy("rank").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(
        "first < last"
    ).select("rank", "first"))
    return materialize(suffixes.join(intervals, "rank").select(*suffixes.columns, (place > F.col("first")).alias("copy")))


def repeated_runs(lines: DataFrame) -> DataFrame:
    """Runs of lines that stand earlier: ``doc_id, text_digest, line, end``, without the line at ``end``.

    ``lines`` holds ``doc_id, text_digest, line, rank``, with equal ranks for equal lines.
    """
    document = Window.partitionBy("doc_id", "text_digest").orderBy("line")
    found, length = None, 1
    tied = tied_suffixes(lines)
    while found is None or not tied.isEmpty():
        runs = tied.filter("copy").select("doc_id", "text_digest", "line", (F.col("line") + length).alias("end"))
        found = runs if found is None else found.unionByName(runs)
        second = F.max("rank").over(document.rangeBetween(length, length))
        longer = tied.withColumn("second", second).filter("second is not null")
        tied = tied_suffixes(longer.select("doc_id", "text_digest", "line", F.xxhash64("rank", "second").alias("rank")))
        length *= 2
    return found


def lines_in_runs(runs: DataFrame) -> DataFrame:
    """Per document of ``runs``, whether each line lies in a run: ``copies``, an array up to the last such line."""
    before = Window.partitionBy("doc_id", "text_digest").orderBy("line", "end").rowsBetween(Window.unboundedPreceding, -1)
    known = runs.withColumn("known", F.coalesce(F.max("end").over(before), F.lit(0)))
    flags = F.concat(
        F.array_repeat(F.lit(False), F.greatest(F.col("line") - F.col("known"), F.lit(0))),
        F.array_repeat(F.lit(True), F.greatest(F.col("end") - F.greatest("line", "known"), F.lit(0))),
    )
    parts = F.sort_array(F.collect_list(F.struct("line", "end", flags.alias("flags"))))
    return known.groupBy("doc_id", "text_digest").agg(F.flatten(parts["flags"]).alias("copies"))


def delete_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``, other columns kept) without later copies of runs of one line or more.

    Copies are in order of ``doc_id`` and line. Adds nothing to a text that has
    no such copy; a text of copies alone becomes empty. NULL texts stay NULL.
    Rows without ``doc_id`` stay as they are and make nothing a copy. Rows that
    repeat both id and text are one document.
    """
    known = docs.filter("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_digest"), "text")
    lines = known.select("doc_id", "text_digest", F.posexplode(line_ranks(F.col("text"))).alias("line", "rank")).filter("rank is not null")
    digest, copies = free_name(docs, "text_digest"), free_name(docs, "copies")
    marked = lines_in_runs(repeated_runs(lines)).withColumnsRenamed({"text_digest": digest, "copies": copies})
    joined = docs.withColumn(digest, F.xxhash64("text")).join(marked, ["doc_id", digest], "left")
    left = F.filter(F.split("text", "\n"), lambda _, at: ~F.coalesce(F.get(F.col(copies), at), F.lit(False)))
    text = F.when(F.col(copies).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.withColumn("text", text).select(*docs.columns)


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier, and its lines before and after."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    count = lambda text: F.when(text != "", F.size(F.split(text, "\n"))).otherwise(0)
    left = delete_repeated_runs(docs.withColumn("n_lines", count(F.col("text"))))
    return left.select("doc_id", "n_lines", count(F.col("text")).alias("n_kept"), "text")
