"""One row per key: last-wins dedupe, upsert and column-owning merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampNTZType

#: Types whose values an aggregate can replace in place.
_FIXED = (NumericType, BooleanType, TimestampNTZType)


def latest_per_key(df: DataFrame, key_cols: list[str], order: Column | str, value_cols: list[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order`` (a total order, NULLs first).

    ``max_by`` is an aggregate with a map-side partial step (sort-based when
    the values hold strings), so a key held by many rows is reduced to one
    row per task before the shuffle. Where the order and all values are numbers,
    each column has an aggregate of its own: these are hashed, so rows are not sorted.
    """
    order = F.col(order) if isinstance(order, str) else order
    if all(isinstance(f.dataType, _FIXED) for f in df.select(order, *value_cols).schema):
        return df.groupBy(*key_cols).agg(*[F.max_by(c, order).alias(c) for c in value_cols])
    winner = F.max_by(F.struct(*value_cols), order).alias("_winner")
    return df.groupBy(*key_cols).agg(winner).select(
        *key_cols, *[F.col("_winner")[c].alias(c) for c in value_cols]
    )


def non_null_keys(df: DataFrame, key_cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in key_cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def upsert_by_key(target: DataFrame, incoming: DataFrame, key_cols: list[str], change_col: str | None = None) -> DataFrame:
    """Insert new keys, replace matching ones whole (NULLs included), keep the rest.

    With ``change_col`` each row says whether it was 'inserted', 'updated' or 'kept'.
    """
    value_cols = [c for c in target.columns if c not in key_cols]
    t = target.select(*key_cols, F.struct(*value_cols).alias("_t"), F.lit(True).alias("_in_t"))
    i = incoming.select(*key_cols, F.struct(*value_cols).alias("_i"), F.lit(True).alias("_in_i"))
    joined = t.join(i, key_cols, "full_outer")
    has_new = F.coalesce(F.col("_in_i"), F.lit(False))
    cols = [*key_cols] + [F.when(has_new, F.col("_i")[c]).otherwise(F.col("_t")[c]).alias(c) for c in value_cols]
    if change_col:
        cols.append(
            F.when(has_new & F.col("_in_t").isNotNull(), "updated")
            .when(has_new, "inserted")
            .otherwise("kept")
            .alias(change_col)
        )
    return joined.select(*cols)


def merge_partial_columns(
    target: DataFrame, incoming: DataFrame, key_cols: list[str], owned_cols: list[str], all_cols: list[str]
) -> DataFrame:
    """Replace only ``owned_cols`` for incoming keys; other columns keep the target's values.

    An incoming NULL overwrites (this is not a coalesce). Keys new to the
    table get NULL in the columns they do not own.
    """
    other_cols = [c for c in all_cols if c not in key_cols and c not in owned_cols]
    t = target.select(*key_cols, F.struct(*[c for c in all_cols if c not in key_cols]).alias("_t"))
    i = incoming.select(*key_cols, F.struct(*owned_cols).alias("_i"), F.lit(True).alias("_in_i"))
    joined = t.join(i, key_cols, "full_outer")
    has_new = F.coalesce(F.col("_in_i"), F.lit(False))
    cols = []
    for c in all_cols:
        if c in key_cols:
            cols.append(F.col(c))
        elif c in owned_cols:
            cols.append(F.when(has_new, F.col("_i")[c]).otherwise(F.col("_t")[c]).alias(c))
        else:
            cols.append(F.col("_t")[c].alias(c))
    assert set(other_cols) <= set(all_cols)
    return joined.select(*cols)


def combine_feeds(left: DataFrame, right: DataFrame, key_cols: list[str], all_cols: list[str]) -> DataFrame:
    """One row per key present in either feed; each feed supplies its own columns, NULL where it has no row."""
    return left.join(right, key_cols, "full_outer").select(*all_cols)
