"""Physical plans: no Python in the hot path, pushdown and join shapes."""

from turnstile.plans import core, facts, messages


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_and_no_nested_loop(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    for df in (facts.enrich_passage_facts(spark, tables_dir), facts.refresh_gate_analysis_mart(spark, tables_dir),
               messages.parse_passage_messages(spark, tables_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_high_water_filter_reaches_the_scan(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    core.facts(spark, tables_dir).write.partitionBy("dm_date_id").parquet(f"{scratch}/fact")
    df = spark.read.parquet(f"{scratch}/fact").filter("dm_date_id >= 20260320 and timestamp > '2026-03-20'")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(dm_date_id" in plan
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in plan


def test_snapshot_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(facts.lookup_gate_as_of(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<message_id:bigint,publish_time:timestamp,payload:string>" in plan


def test_large_dimension_path_gives_same_facts(spark, data_dir):
    """With broadcasts off (as for dimensions too big to broadcast) the
    lookups run as sort-merge joins and return the same facts."""
    from frames import diff

    tables_dir = f"{data_dir}/sf0.001"
    want = facts.enrich_passage_facts(spark, tables_dir).toPandas()
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = facts.enrich_passage_facts(spark, tables_dir)
        got = df.toPandas()
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert diff(got, want, list(want.columns)) is None


def test_card_scans_partition_by_card_and_day(spark, data_dir):
    from turnstile.plans import activity

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = activity.anti_passback_violations(spark, f"{data_dir}/sf0.001")._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "hashpartitioning(dm_passcard_key#" in plan
    assert ", _bucket#" in plan
