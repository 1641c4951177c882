"""Versioned (type 2) dimensions built from snapshot files.

Each snapshot file is a full or partial export of one entity, stamped with
its export time (the last number in its name).  Files apply in export order:

* lines of one key in one file collapse to one (identical lines count once,
  otherwise the greatest change hash wins);
* a key without an open version opens one; a key whose hash differs from its
  open version closes that version at the file time and opens a new one; an
  equal hash changes nothing; keys absent from a file stay open;
* a version is ``[start, end)``; the open one has a null end and flag ``Y``.

All files are applied in one pass instead of a loop: after the collapse each
key holds one row per file that mentions it, and a window over the key's
rows, ordered by file time, marks where the hash changes.  That is exactly
the sequential outcome, because an unchanged file never moves the open
version and an absent key never closes it.  The same code applies new files
on top of an existing dimension: the open version of each key joins the
window as an anchor, and files not newer than it are ignored, so reloading
a loaded file adds nothing.

Cost: one shuffle by key for the collapse (map-side combined, so keys
repeated within a file cost one row per task) and the window reuses that
partitioning.  A key's window holds one row per file mentioning it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.hashing import row_hash, surrogate_key
from turnstile.functions.timekeys import epoch_to_ntz, export_epoch

START, END = "effective_start_date", "effective_end_date"


@dataclass(frozen=True)
class DimensionSpec:
    """How one entity's snapshot lines become dimension versions.

    ``key`` and each entry of ``attributes`` are expressions over a snapshot
    line; ``tracked`` are the expressions hashed (in order) to detect change.
    ``finish`` runs over all versions of a load (anchors and new versions,
    ordered per key by start) to derive columns that depend on the previous
    version, such as the person's previous department.
    """

    entity: str
    key_name: str
    key: Callable[[], Column]
    tracked: Callable[[], list[Column]]
    attributes: Callable[[], dict[str, Column]]
    surrogate_name: str
    flag_name: str
    hash_name: str
    required_line: Callable[[], Column] = field(default=lambda: F.lit(True))
    finish: Callable[[DataFrame], DataFrame] | None = None
    carried: tuple[tuple[str, str], ...] = ()

    def attribute_names(self) -> list[str]:
        return list(self.attributes().keys())

    def output_columns(self) -> list[str]:
        return ([self.surrogate_name, self.key_name] + self.attribute_names() + [c for c, _ in self.carried]
                + [START, END, self.flag_name, self.hash_name])


def stage_lines(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Snapshot lines to one staged row per (key, file): the file's export
    time, the change hash and the typed attributes."""
    attrs = [c.alias(n) for n, c in spec.attributes().items()]
    typed = (
        lines.filter(spec.required_line())
        .select(
            F.col("file_name"),
            export_epoch("file_name").alias("export_epoch"),
            spec.key().alias(spec.key_name),
            row_hash(spec.tracked()).alias(spec.hash_name),
            F.struct(*attrs).alias("attrs"),
        )
        .filter(F.col(spec.key_name).isNotNull())
    )
    return (
        typed.groupBy(spec.key_name, "export_epoch", "file_name")
        .agg(F.max(spec.hash_name).alias(spec.hash_name),
             F.max_by("attrs", spec.hash_name).alias("attrs"))
        .withColumn("file_time", epoch_to_ntz("export_epoch"))
    )


def apply_snapshots(staged: DataFrame, spec: DimensionSpec, dim: DataFrame | None = None) -> DataFrame:
    """Apply staged snapshot rows (any number of files) to ``dim`` (or to an
    empty dimension) and return the whole new dimension, one row per version.

    Adds the helper column ``opened_by`` (file name of the file that opened a
    version, null for versions that existed before) so callers can count
    versions per file; ``versions(...)`` drops it.
    """
    key, hash_name = spec.key_name, spec.hash_name
    names = spec.attribute_names()
    carried = [c for c, _ in spec.carried]
    carried_types = dict(spec.carried)
    attr_struct = F.struct(*[F.col("attrs")[n].alias(n) for n in names])

    new_rows = staged.select(
        key, F.col("file_time").alias("t"), "file_name", hash_name,
        attr_struct.alias("attrs"),
        *[F.lit(None).cast(carried_types[c]).alias(c) for c in carried],
        F.lit(None).cast("string").alias("_surrogate"),
        F.lit(False).alias("_anchor"),
    )
    if dim is not None:
        open_versions = dim.filter(F.col(END).isNull())
        anchors = open_versions.select(
            key, F.col(START).alias("t"), F.lit(None).cast("string").alias("file_name"), hash_name,
            F.struct(*[F.col(n) for n in names]).alias("attrs"),
            *[F.col(c) for c in carried],
            F.col(spec.surrogate_name).alias("_surrogate"),
            F.lit(True).alias("_anchor"),
        )
        rows = anchors.unionByName(new_rows)
        history = dim.filter(F.col(END).isNotNull())
    else:
        rows = new_rows
        history = None

    by_key = Window.partitionBy(key)
    in_order = by_key.orderBy("t", F.col("_anchor").desc(), "file_name")
    anchor_time = F.max(F.when(F.col("_anchor"), F.col("t"))).over(by_key)
    rows = rows.withColumn("_anchor_t", anchor_time).filter(
        F.col("_anchor") | F.col("_anchor_t").isNull() | (F.col("t") > F.col("_anchor_t")))
    prev_hash = F.col("_prev_hash")
    opening = rows.withColumn("_prev_hash", F.lag(hash_name).over(in_order)).filter(
        F.col("_anchor") | prev_hash.isNull() | (F.col(hash_name) != prev_hash)
    )
    by_start = by_key.orderBy("t")
    versions = (
        opening.withColumn(END, F.lead("t").over(by_start))
        .withColumn(START, F.col("t"))
        .withColumn(spec.surrogate_name,
                    F.coalesce(F.col("_surrogate"), surrogate_key(spec.entity, F.col(key), F.col("t"))))
        .withColumn(spec.flag_name, F.when(F.col(END).isNull(), F.lit("Y")).otherwise(F.lit("N")))
        .withColumn("opened_by", F.when(~F.col("_anchor"), F.col("file_name")))
        .select(spec.surrogate_name, key, "attrs.*", *carried, START, END, spec.flag_name, hash_name, "opened_by")
    )
    if spec.finish is not None:
        versions = spec.finish(versions)
    versions = versions.select(*spec.output_columns(), "opened_by")
    if history is not None:
        versions = history.select(*spec.output_columns()).withColumn(
            "opened_by", F.lit(None).cast("string")).unionByName(versions)
    return versions


def load_dimension(lines: DataFrame, spec: DimensionSpec, dim: DataFrame | None = None) -> DataFrame:
    """Snapshot lines (any number of files) applied to ``dim``; one row per
    version, columns as the dimension table."""
    return apply_snapshots(stage_lines(lines, spec), spec, dim).drop("opened_by")


def file_counts(lines: DataFrame, accepted: DataFrame, spec: DimensionSpec) -> DataFrame:
    """What each snapshot file does to an empty dimension when all load in
    order: keys that are new, changed, unchanged or, though known, absent.

    ``lines`` are all lines and name the files, ``accepted`` those that load.
    Counts are taken per key and file, then per file, so the last window orders
    one row for each file.
    """
    in_order = Window.partitionBy(spec.key_name).orderBy("file_time", "file_name")
    prior, own = F.col("_prior"), F.col(spec.hash_name)
    met = stage_lines(accepted, spec).withColumn("_prior", F.lag(own).over(in_order))
    found = met.groupBy("file_name").agg(
        F.count_if(prior.isNull()).alias("new_keys"), F.count_if(prior != own).alias("changed_keys"),
        F.count_if(prior == own).alias("unchanged_keys"))
    names = ("new_keys", "changed_keys", "unchanged_keys")
    idle = lines.select("file_name").distinct().select("file_name", *[F.lit(0).cast("long").alias(n) for n in names])
    per_file = found.unionByName(idle).groupBy("file_name").agg(*[F.sum(n).alias(n) for n in names]).withColumn(
        "file_time", epoch_to_ntz(export_epoch("file_name")))
    earlier = Window.orderBy("file_time", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.sum("new_keys").over(earlier), F.lit(0))
    return per_file.select(
        F.lit(spec.entity).alias("entity"), "file_name", "file_time", *names,
        (known - F.col("changed_keys") - F.col("unchanged_keys")).alias("absent_keys"),
        (F.col("new_keys") + F.col("changed_keys")).alias("versions_opened"))


def previous_value_carried(versions: DataFrame, key: str, value: str, prev_name: str) -> DataFrame:
    """Type 3 column: the value a key held before its last change of ``value``.

    On a key's first version it is null (or, for a version that existed
    before this load, its stored value); when ``value`` changes (null-safe)
    it takes the previous version's value; otherwise it is carried forward.
    """
    w = Window.partitionBy(key).orderBy(START)
    prior = F.lag(value).over(w)
    is_first = F.row_number().over(w) == 1
    marker = (
        F.when(is_first, F.struct(F.col(prev_name).alias("v")))
        .when(~prior.eqNullSafe(F.col(value)), F.struct(prior.alias("v")))
    )
    upto_here = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (versions.withColumn("_mark", marker)
            .withColumn(prev_name, F.last("_mark", ignorenulls=True).over(upto_here)["v"])
            .drop("_mark"))
