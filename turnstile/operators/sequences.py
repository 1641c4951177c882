"""Ordered scans over each card's passages, safe for hot cards.

A plain window partitioned by card sends all of a card's passages to one
task; a shared visitor card can carry a large share of all traffic.  These
helpers partition by (card, hour) instead, and stitch the hours together by the
first and last passage of each: the previous row of an hour's first passage is the
last passage of the card's previous active hour.  These are two rows per card and
active hour, so for a busy card they grow with time, not with traffic.  All windows
follow each other, so the rows themselves are computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _edges(key: str, order: Sequence[str]) -> WindowSpec:
    """The first and last rows of all buckets of a key, as one group in order; the
    other rows stay with their bucket."""
    return Window.partitionBy(key, F.when(~F.col("_first") & ~F.col("_last"), F.col("_bucket"))).orderBy(
        *order, F.col("_first").desc())


def _bucketed(df: DataFrame, key: str, order: Sequence[str], bucket: Column) -> tuple[DataFrame, WindowSpec]:
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    return df.withColumn("_bucket", bucket).withColumns({
        "_first": F.lag(F.lit(1)).over(inside).isNull(), "_last": F.lead(F.lit(1)).over(inside).isNull()}), inside


def with_previous(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                  fields: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<field>`` from the previous row of the same ``key`` in
    ``order``, across buckets.  Rows that are equal in ``order`` follow each other
    in any order."""
    row = F.struct(*[F.col(f).alias(f) for f in fields])
    rows, inside = _bucketed(df, key, order, bucket)
    rows = rows.withColumn("_prev", F.lag(row).over(inside))
    rows = rows.withColumn("_prev", F.coalesce("_prev", F.lag(row).over(_edges(key, order))))
    return rows.withColumns({f"{prefix}{f}": F.col("_prev")[f] for f in fields}).drop("_prev", "_first", "_last", "_bucket")


def with_last_marked(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                     mark: str, value: str, out: str) -> DataFrame:
    """Adds ``out``: ``value`` of the latest row at or before this one (same
    ``key``, in ``order``) whose ``mark`` is true; null when none.  Rows that are
    equal in ``order`` see each other's marks."""
    rows, inside = _bucketed(df, key, order, bucket)
    upto = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local", F.last(F.when(F.col(mark), F.col(value)), ignorenulls=True).over(upto))
    before = _edges(key, order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_carry", F.when(F.col("_first"), F.last("_local", ignorenulls=True).over(before)))
    carried = F.max("_carry").over(Window.partitionBy(key, "_bucket"))
    return rows.withColumn(out, F.coalesce("_local", carried)).drop("_local", "_carry", "_first", "_last", "_bucket")


def hour_bucket(ts: str = "timestamp") -> Column:
    """Hour of a timestamp, the bucket used to split hot cards."""
    return F.date_trunc("hour", F.col(ts))
