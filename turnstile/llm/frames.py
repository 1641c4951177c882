"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from turnstile.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so
    that later steps neither repeat the work nor depend on one executor."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and(rows: DataFrame, columns: str) -> StructType:
    """The schema of ``rows``' column ``id``, of whatever type, then ``columns``."""
    return StructType([StructField("id", rows.schema["id"].dataType), *StructType.fromDDL(columns)])


def hash_sample(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About twice ``rows`` rows, or all if there are fewer, picked by the hash of
    ``columns``.  Taking the first ``rows`` of these sends little to the driver
    from each of many tasks."""
    share = min(1.0, 2 * rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) < share * (1 << 40))


def running_start(df: DataFrame, keys: list[str], part: str, order: list[Column], size: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``size`` over all earlier rows of the same
    ``keys``, in order of ``part`` and then ``order``.

    The sum runs inside each (keys, part) and adds the totals of earlier parts,
    so a key that holds most rows still spreads over many tasks.
    """
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(*keys, part).agg(F.sum(size).alias("_total"))
              .select(*keys, part, F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_before")))
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in (*keys, part)]
    joined = df.alias("l").join(totals.alias("r"), same)
    return (joined.select("l.*", "r._before")
            .withColumn(out, F.col("_before") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .drop("_before"))
