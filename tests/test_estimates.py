"""Approximate and learned results against exact or held-out answers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from turnstile.plans import core, facts, messages, models


def test_distinct_card_estimates_within_bounds(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    est = {(r["gate_key"], r["dm_date_id"]): r["cards_estimate"]
           for r in facts.approx_distinct_cards_daily(spark, tables_dir).collect()}
    exact = {(r["g"], r["dm_date_id"]): r["n"] for r in core.facts(spark, tables_dir).groupBy(
        F.col("dm_gate_key").cast("string").alias("g"), "dm_date_id").agg(
        F.count_distinct("dm_passcard_key").alias("n")).collect()}
    assert set(est) == set(exact)
    close = 0
    for k, n in exact.items():
        e = est[k]
        assert abs(e - n) <= max(0.15 * n, 2 if n < 20 else 0), (k, e, n)
        close += abs(e - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_lag_quantiles_within_rank_bounds(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    got = {r["event_date"]: r for r in messages.approx_publish_lag_quantiles(spark, tables_dir).collect()}
    p = core.passages(spark, tables_dir).filter(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("d"),
        ((F.unix_micros("publish_time") - F.unix_micros("timestamp")) / 1e6).alias("lag")).toPandas()
    for d, grp in p.groupby("d"):
        lags = sorted(grp["lag"])
        n = len(lags)
        r = got[d]
        assert r["passages"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = lags[max(0, min(n - 1, int((q - 0.01) * n)))]
            hi = lags[max(0, min(n - 1, int(-(-(q + 0.01) * n // 1))))]
            assert lo - 1e-6 <= v <= hi + 1e-6, (d, q, v, lo, hi)


def test_heavy_hitters_complete_and_exact(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    f = core.facts(spark, tables_dir)
    n = f.count()
    counts = {r["dm_passcard_key"]: r["c"] for r in f.groupBy("dm_passcard_key").agg(F.count("*").alias("c")).collect()}
    got = {r["dm_passcard_key"]: r["passages_estimate"] for r in facts.heavy_hitter_cards(spark, tables_dir).collect()}
    for card, c in counts.items():
        if c > 0.001 * n:
            assert card in got
        if c < 0.0005 * n:
            assert card not in got
    for card, e in got.items():
        assert abs(e - counts[card]) <= 0.0005 * n


def _synthetic_facts(spark, weeks=4, seed=3):
    # Made-up traffic: gate 1 busy on weekday mornings, gate 2 flat and light.
    rnd = random.Random(seed)
    start = dt.datetime(2026, 3, 2)
    rows, i = [], 0
    for day in range(7 * weeks):
        d = start + dt.timedelta(days=day)
        for hour in range(24):
            busy = d.weekday() < 5 and 7 <= hour <= 9
            for gate, mean in ((1, 30 if busy else 2), (2, 3)):
                for _ in range(max(0, int(rnd.gauss(mean, mean ** 0.5)))):
                    t = d + dt.timedelta(hours=hour, seconds=rnd.randint(0, 3599))
                    rows.append((f"p{i}", gate, t))
                    i += 1
    return spark.createDataFrame(rows, "id string, dm_gate_key long, timestamp timestamp")


def test_forecast_beats_flat_mean_on_held_out_week(spark):
    f = _synthetic_facts(spark)
    train_end = dt.date(2026, 3, 22)
    profile = models.seasonal_profile(f, spark, dt.date(2026, 3, 2), train_end)
    fc = models.forecast_week(profile, "2026-03-23 00:00:00")
    actual = f.filter(F.to_date("timestamp") > F.lit(train_end)).groupBy(
        F.col("dm_gate_key").cast("string").alias("gate_key"), F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count("*").alias("n"))
    j = fc.join(actual, ["gate_key", "hour_start"], "left").fillna(0, subset=["n"])
    flat = f.filter(F.to_date("timestamp") <= F.lit(train_end)).groupBy(
        F.col("dm_gate_key").cast("string").alias("gate_key")).agg((F.count("*") / (21 * 24)).alias("flat"))
    j = j.join(flat, "gate_key")
    err = j.agg(F.avg(F.abs(F.col("forecast_passages") - F.col("n"))).alias("model"),
                F.avg(F.abs(F.col("flat") - F.col("n"))).alias("flat")).first()
    assert fc.count() == 2 * 168
    assert err["model"] < 0.6 * err["flat"]


def test_outlier_scores_rank_a_planted_card_first(spark, data_dir, monkeypatch):
    tables_dir = f"{data_dir}/sf0.01"
    base = models.card_features(spark, tables_dir)
    planted = spark.createDataFrame([(-1, 5000, 30, 150, 0.9, 0.8, 400, 2000.0)], base.schema)
    monkeypatch.setattr(models, "card_features", lambda s, d: base.unionByName(planted))
    scored = models.card_behaviour_outliers(spark, tables_dir).orderBy(F.col("outlier_score").desc()).first()
    assert scored["dm_passcard_key"] == -1


def test_models_resolve_passages_once(spark, scratch, monkeypatch):
    rows = [("a", 7, 1, "2026-03-02 08:00:00"), ("b", 8, 1, "2026-03-02 18:00:00"), ("c", 7, 2, "2026-03-03 08:30:00")]
    spark.createDataFrame(rows, "id string, dm_gate_key long, dm_passcard_key long, t string").selectExpr(
        "*", "timestamp(t) as timestamp", "1L as dm_status_id", "20260302L as dm_date_id").write.parquet(f"{scratch}/resolved")
    monkeypatch.setattr(models.core, "facts", lambda *_: spark.read.parquet(f"{scratch}/resolved"))
    features = models.card_features(spark, "no tables are read beside these")
    forecast = models.gate_traffic_forecast(spark, "no tables are read beside these")
    assert {r["dm_passcard_key"]: (r["passages"], r["gates"], r["sessions"]) for r in features.collect()} == {1: (2, 2, 2), 2: (1, 1, 1)}
    assert forecast.count() == 2 * 168
    for result in (features, forecast):
        assert not [f for f in result.inputFiles() if f"{scratch}/resolved" in f]
