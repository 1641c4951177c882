"""Scheduled loads that stop and go on, against loads that never stop."""

from pyspark.sql import functions as F

from frames import diff
from turnstile.plans import corrections, scheduled, warehouse
from turnstile.sources import warehouse as wh

CUTOFFS = ("2026-03-08", "2026-03-15", "2026-03-22", "2026-03-29")
STORED = (("target", "fk_passage"), ("target", "error_fk_passage"), ("marts", "throughput_datamart"),
          ("marts", "gate_analysis_datamart"), ("landing", "load_audit"))


def test_stops_change_no_table(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    stops = ("start", "facts", "errors", "throughput", "analysis")
    roots = f"{scratch}/stopped", f"{scratch}/whole"
    for root, own in zip(roots, (stops, (None,) * 5)):
        scheduled.run_with_stops(spark, root, tables_dir, CUTOFFS, own)
    for layer, name in STORED:
        left, right = (warehouse.read_table(spark, root, layer, name).toPandas() for root in roots)
        assert len(left) and diff(left, right, list(left.columns)) is None, name
    added = {(r["run_number"], r["attempt"]): (r["facts"], r["errors"]) for r in scheduled.attempts(spark, roots[0]).collect()}
    loaded = {r["run_number"]: (r["facts"], r["errors"])
              for r in corrections.audited_incremental_loads(spark, tables_dir, CUTOFFS).collect()}
    assert added == {(run, attempt): (facts * (attempt == (1 if run > 1 else 2)), errors * (attempt == (1 if run > 2 else 2)))
                     for run, (facts, errors) in loaded.items() for attempt in (1, 2)}


def test_a_stop_between_counting_and_moving_loses_nothing(spark, data_dir, scratch, monkeypatch):
    tables_dir, move, moved = f"{data_dir}/sf0.001", scheduled.files.move, []

    def stops_once(session, src, dst):
        if "fk_passage_run_" in src and len(moved) == 3:
            moved.append(src)
            raise scheduled.Stopped("while files move")
        moved.append(src)
        return move(session, src, dst)

    monkeypatch.setattr(scheduled.files, "move", stops_once)
    plans, write = [], scheduled._write_counted
    monkeypatch.setattr(scheduled, "_write_counted", lambda rows, path: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or write(rows, path))
    scheduled.run_with_stops(spark, scratch, tables_dir, (), ("in the middle",))
    facts = warehouse.read_table(spark, scratch, "target", "fk_passage")
    counted = scheduled.attempts(spark, scratch).agg(F.sum("facts"), F.max("attempt")).first()
    assert tuple(counted) == (facts.count(), 2) and facts.count() == facts.select("id").distinct().count()
    audit = wh.read(spark, scratch, "landing", "load_audit").where("outcome = 'fact'").first()
    assert audit["rows"] == facts.count()
    assert plans and not [plan for plan in plans if "Join" in plan]  # facts and errors come from one lookup
