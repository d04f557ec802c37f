"""Distributed running sums and ranks.

A window partitioned only by a batch key puts the whole batch in one task,
and one batch may hold a large share of all rows. These helpers instead
range-partition the rows by (group, order), compute sums inside each slice,
and add the totals of earlier slices from a table with one row per slice and
group, which is as small as the number of slices plus groups. The inputs
are narrow (one row per response or package, not per record), so the sliced
rows are materialized once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.session import materialize, shuffle_partitions

_SLICE = "_slice"


def exclusive_running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    value_col: str,
    out_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over earlier rows of the same group.

    ``order_cols`` must order the rows of a group totally (ascending, NULLs
    first). Group columns must not be NULL.
    """
    return exclusive_running_sums(df, group_cols, order_cols, {value_col: out_col}, slices)


def exclusive_running_sums(
    df: DataFrame, group_cols: list[str], order_cols: list[str | Column], sums: dict[str, str], slices: int | None = None
) -> DataFrame:
    """Like :func:`exclusive_running_sum` for several columns at once: ``sums`` names the output of each value column."""
    n = slices or shuffle_partitions(df.sparkSession)
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # The slice ids feed two branches below; materializing them once keeps both on
    # the same range bounds (a second range exchange could sample other bounds).
    ranged = materialize(df.repartitionByRange(n, *keys).withColumn(_SLICE, F.spark_partition_id()))
    inside = Window.partitionBy(_SLICE, *group_cols).orderBy(*keys[len(group_cols):]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0))
    local = ranged.withColumns({f"_local_{out}": before(value, inside) for value, out in sums.items()})
    totals = ranged.groupBy(_SLICE, *group_cols).agg(*[F.sum(value).alias(f"_total_{out}") for value, out in sums.items()])
    earlier = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_SLICE, *group_cols, *[before(f"_total_{out}", earlier).alias(f"_slice_{out}") for out in sums.values()])
    joined = local.join(offsets, [_SLICE, *group_cols])
    joined = joined.withColumns({out: (F.col(f"_local_{out}") + F.col(f"_slice_{out}")).cast("bigint") for out in sums.values()})
    return joined.drop(_SLICE, *[f"{part}_{out}" for part in ("_local", "_slice") for out in sums.values()])


def dense_rank_by_order(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    out_col: str,
    weight_col: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """1-based row number within each group by ``order_cols``, computed without a single-task window.

    With ``weight_col`` the row number counts weighted rows (for example the
    records held by a package), giving the rank of the row's first unit.
    """
    if weight_col is None:
        df = df.withColumn("_one", F.lit(1))
        weight_col = "_one"
    out = exclusive_running_sum(df, group_cols, order_cols, weight_col, "_before", slices)
    out = out.withColumn(out_col, F.col("_before") + 1).drop("_before")
    return out.drop("_one") if weight_col == "_one" else out
