"""Learned profiles: hourly gate traffic forecasts and unusual card behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import facts as fx
from turnstile.operators.dimensions import build_calendar
from turnstile.plans import core
from turnstile.plans.activity import visits
from turnstile.session import cut_lineage, scratch_dir
from turnstile.sources import warehouse as wh


def _facts_once(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """These columns of the facts, stored, so that passages are resolved once however
    often a model reads them."""
    path = scratch_dir(spark, "model-facts")
    wh.writer(core.facts(spark, tables_dir).select(*columns)).parquet(path)
    return spark.read.parquet(path)


def _date_text(d) -> str:
    return d.strftime("%Y-%m-%d")


def seasonal_profile(facts: DataFrame, spark: SparkSession, first_day, last_day) -> DataFrame:
    """Mean passages per gate, weekday and hour over the training days;
    hours without passages count as zero, through the number of training
    dates falling on each weekday."""
    days = build_calendar(spark, _date_text(first_day), _date_text(last_day)).groupBy("week_day").agg(
        F.count("*").alias("days"))
    train = facts.filter(F.to_date("timestamp").between(F.lit(first_day), F.lit(last_day)))
    counts = train.groupBy(F.col("dm_gate_key").cast("string").alias("gate_key"),
                           (F.dayofweek("timestamp") - 1).cast("long").alias("week_day"),
                           F.hour("timestamp").alias("hour")).agg(F.count("*").alias("passages"))
    return counts.join(F.broadcast(days), "week_day").withColumn("expected", F.col("passages") / F.col("days"))


def forecast_week(profile: DataFrame, first_hour) -> DataFrame:
    """The next 168 hours for every gate of the profile: each hour gets its
    (weekday, hour) mean; combinations never seen forecast zero."""
    gates = profile.select("gate_key").distinct()
    start = F.lit(first_hour).cast("timestamp")
    hours = gates.select("gate_key", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("h")).withColumn(
        "hour_start", start + F.make_dt_interval(hours=F.col("h")))
    hours = hours.withColumn("week_day", (F.dayofweek("hour_start") - 1).cast("long")).withColumn(
        "hour", F.hour("hour_start"))
    j = hours.join(profile.select("gate_key", "week_day", "hour", "expected"), ["gate_key", "week_day", "hour"], "left")
    return j.select("gate_key", "hour_start", F.coalesce(F.col("expected"), F.lit(0.0)).alias("forecast_passages"))


def gate_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly passages per gate for the week after the last fact day,
    forecast from the weekday-by-hour profile of all earlier facts."""
    f = _facts_once(spark, tables_dir, "dm_gate_key", "timestamp")
    span = f.agg(F.min(F.to_date("timestamp")).alias("lo"), F.max(F.to_date("timestamp")).alias("hi")).first()
    profile = seasonal_profile(f, spark, span["lo"], span["hi"])
    import datetime as _dt
    first_hour = _dt.datetime.combine(span["hi"] + _dt.timedelta(days=1), _dt.time())
    return forecast_week(profile, first_hour.strftime("%Y-%m-%d %H:%M:%S"))


FEATURES = ["passages", "active_days", "gates", "denied_share", "night_share", "sessions", "mean_session_minutes"]


def card_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage features per card: volume, active days, gates used, share of
    denied and of night-time (00-05 UTC) passages, visits and their length."""
    f = _facts_once(spark, tables_dir, "dm_passcard_key", "dm_gate_key", "dm_status_id", "dm_date_id", "timestamp")
    base = f.groupBy("dm_passcard_key").agg(
        F.count("*").alias("passages"),
        F.count_distinct("dm_date_id").alias("active_days"),
        F.count_distinct("dm_gate_key").alias("gates"),
        F.avg(F.col("dm_status_id").isin(*fx.DENIED).cast("double")).alias("denied_share"),
        F.avg((F.hour("timestamp") < 6).cast("double")).alias("night_share"))
    sessions = visits(f).groupBy("dm_passcard_key").agg(
        F.count("*").alias("sessions"),
        F.avg((F.unix_seconds("session_end") - F.unix_seconds("session_start")) / 60.0).alias("mean_session_minutes"))
    return base.join(sessions, "dm_passcard_key", "left").fillna(0, subset=["sessions", "mean_session_minutes"])


def card_behaviour_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's robust distance from typical usage: per feature, the
    distance from the median in units of 1.4826 x the median absolute
    deviation (approximate quantiles), combined as a root sum of squares.
    Higher scores are more unusual; ``top_feature`` names the largest term."""
    feats = cut_lineage(
        card_features(spark, tables_dir).select("dm_passcard_key", *[F.col(c).cast("double") for c in FEATURES]))
    med = feats.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in FEATURES]).first()
    dev = feats.agg(*[F.percentile_approx(F.abs(F.col(c) - F.lit(med[c])), 0.5, 10000).alias(c)
                      for c in FEATURES]).first()
    # where most cards have the median value, the mean deviation gives the scale
    mean = feats.agg(*[F.avg(F.abs(F.col(c) - F.lit(med[c]))).alias(c) for c in FEATURES]).first()
    z = {}
    for c in FEATURES:
        scale = 1.4826 * dev[c] if dev[c] else 1.2533 * (mean[c] or 0.0)
        z[c] = (F.col(c) - F.lit(med[c])) / F.lit(scale) if scale > 0 else F.lit(0.0)
    scored = feats.select("dm_passcard_key", *FEATURES, *[z[c].alias(f"z_{c}") for c in FEATURES])
    score = F.sqrt(sum((F.col(f"z_{c}") * F.col(f"z_{c}") for c in FEATURES), F.lit(0.0)))
    top = F.array_max(F.array(*[F.struct(F.abs(F.col(f"z_{c}")).alias("v"), F.lit(c).alias("name"))
                                for c in FEATURES]))["name"]
    return scored.select("dm_passcard_key", *FEATURES, score.alias("outlier_score"), top.alias("top_feature"))
