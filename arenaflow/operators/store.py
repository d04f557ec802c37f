"""Reading records back out of the package store, in load order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.operators.broadcast import bounded_broadcast
from arenaflow.operators.ordering import dense_rank_by_order, exclusive_running_sum
from arenaflow.operators.records import explode_elements
from arenaflow.session import materialize
from arenaflow.sources.responses import MOST_SHARED_KEYS

STORE_COLUMNS = ["uid", "job_id", "package", "load_date", "table_name", "package_number", "packages_total", "load_day"]


def package_order(store: DataFrame) -> Column:
    """Load order of packages: load_date, job_id, package_number, uid (NULLs first).

    Packages added by a refresh carry ``batch_end_time`` and ``job_uid``; they
    come after all older packages, ordered by their batch's latest end_time,
    then job uid, then package number.
    """
    if "batch_end_time" in store.columns:
        return F.struct(
            F.col("batch_end_time").isNotNull().alias("added"),
            F.col("load_date"),
            F.col("batch_end_time"),
            F.col("job_uid"),
            F.col("job_id"),
            F.col("package_number"),
            F.col("uid"),
        )
    return F.struct("load_date", "job_id", "package_number", "uid")


def with_package_rank(store: DataFrame) -> DataFrame:
    """The store with ``package_rank``, the place of each package in load order, found by its uid.

    Records then carry one number to be ordered by, where they would repeat all that orders their package.
    """
    order = store.select("uid", F.lit(0).alias("_all"), package_order(store).alias("_package_order"))
    ranks = materialize(dense_rank_by_order(order, ["_all"], ["_package_order"], "package_rank").select("uid", "package_rank"))
    return store.join(bounded_broadcast(ranks, MOST_SHARED_KEYS), "uid")


def package_records(store: DataFrame, keep: list[str]) -> DataFrame:
    """Elements of packages that are JSON arrays: ``keep`` columns, ``position`` and VARIANT ``rec``."""
    return explode_elements(store, J.elements(F.col("package")), keep)


def unread_packages(store: DataFrame) -> DataFrame:
    """Packages that don't give all their records: their text is not a JSON array, or some records exceed 128 MiB."""
    n = J.array_length("package")
    unread = F.col("package").isNotNull() & (n.isNull() | (J.is_large("package") & (n < F.json_array_length("package"))))
    return store.filter(unread).select("uid", "job_id", "table_name", "package_number", "load_date", F.octet_length("package").alias("bytes"))


def ordered_records(store: DataFrame) -> DataFrame:
    """Records with ``_order``, which sorts them in load order: a number if packages are ranked, else a struct."""
    if "package_rank" in store.columns:
        recs = package_records(store, ["package_rank", "table_name"])
        return recs.withColumn("_order", F.shiftleft("package_rank", 31) + F.col("position")).drop("package_rank")
    with_order = store.withColumn("_package_order", package_order(store))
    recs = package_records(with_order, ["_package_order", "table_name"])
    return recs.withColumn("_order", F.struct(F.col("_package_order"), F.col("position"))).drop("_package_order")


def stored_package_records(store: DataFrame) -> DataFrame:
    """Records of every stored package that parses as an array, with ``load_rank``.

    ``load_rank`` is the 1-based rank of the record among all records of its
    source in load order. It is the rank of the package's first record
    (a distributed running sum over package sizes) plus the position.
    """
    sizes = store.select(
        "uid", "table_name", "load_date", "job_id", "package_number",
        J.array_length("package").cast("bigint").alias("n"),
    ).filter(F.col("n").isNotNull())
    firsts = exclusive_running_sum(
        sizes, ["table_name"], ["load_date", "job_id", "package_number", "uid"], "n", "_before"
    ).select("uid", "_before")
    keep = ["uid", "table_name", "job_id", "load_date", "package_number", "_before"]
    recs = package_records(store.join(firsts, "uid"), keep)
    return recs.select(
        "uid", "position", "table_name", "job_id", "load_date", "package_number",
        F.to_json("rec").alias("record"),
        (F.col("_before") + F.col("position") + 1).alias("load_rank"),
    )


def write_store(store: DataFrame, path: str) -> DataFrame:
    """Write a package store at ``path`` partitioned by source and load day; return it read back.

    Each load then reads only its source's folders and retention prunes
    whole days. Rebalancing lets adaptive execution split a hot (source, day)
    over several writers and merge small ones, so no folder gets one file
    per task.
    """
    store.hint("rebalance", "table_name", "load_day").write.mode("overwrite").partitionBy(
        "table_name", "load_day"
    ).parquet(path)
    reader = store.sparkSession.read.schema(store.schema).option("basePath", path)
    return reader.parquet(path).select(*store.columns)
