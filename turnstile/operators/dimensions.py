"""The warehouse's dimensions: five versioned entities loaded from snapshot
files, plus the generated calendar and clock and the seeded lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.scd import START, DimensionSpec, previous_value_carried

# Default expiry of a passcard without one: the calendar's last day key.
OPEN_EXPIRY = 29990101


def _c(name: str):
    return F.col(name)


def _date_id(d):
    return F.date_format(d, "yyyyMMdd").cast("long")


def _person_finish(versions: DataFrame) -> DataFrame:
    v = previous_value_carried(versions, "person_key", "current_dm_department_id", "prev_dm_department_id")
    return (v.withColumn("start_date_id", _date_id("start_date"))
             .withColumn("end_date_id", _date_id("end_date")))


GATE = DimensionSpec(
    entity="gate",
    key_name="gate_key",
    key=lambda: _c("id"),
    tracked=lambda: [_c("contact_information"), _c("state"), _c("throughput")],
    attributes=lambda: {
        "contact_information": _c("contact_information"),
        "state": _c("state"),
        "throughput": _c("throughput"),
    },
    surrogate_name="dm_gate_id",
    flag_name="flag",
    hash_name="hash_id",
)

DEPARTMENT = DimensionSpec(
    entity="department",
    key_name="department_key",
    key=lambda: _c("id"),
    tracked=lambda: [_c("building_id"), _c("name"), _c("description"), _c("parent_id")],
    attributes=lambda: {
        "dm_building_id": _c("building_id"),
        "name": _c("name"),
        "description": _c("description"),
        "parent_id": _c("parent_id"),
    },
    surrogate_name="dm_department_id",
    flag_name="current_flag",
    hash_name="hash_key",
)

LOCATION = DimensionSpec(
    entity="location",
    key_name="location_key",
    key=lambda: _c("id"),
    tracked=lambda: [_c("building_id"), _c("security_id"), _c("gate_id"), _c("room_number"),
                     _c("floor"), _c("description")],
    attributes=lambda: {
        "dm_building_id": _c("building_id"),
        "dm_security_id": _c("security_id"),
        "dm_gate_id": _c("gate_id"),
        "room_number": _c("room_number").try_cast("long"),
        "floor": _c("floor").try_cast("long"),
        "description": _c("description"),
    },
    surrogate_name="dm_location_id",
    flag_name="flag",
    hash_name="hash_id",
)

PERSON_TRACKED = ("department_id", "position_id", "name", "surname", "salary", "phone",
                  "start_date", "end_date")

PERSON = DimensionSpec(
    entity="person",
    key_name="person_key",
    key=lambda: _c("id"),
    tracked=lambda: [_c(n) for n in PERSON_TRACKED],
    attributes=lambda: {
        "current_dm_department_id": _c("department_id"),
        "dm_position_id": _c("position_id"),
        "name": _c("name"),
        "surname": _c("surname"),
        "salary": _c("salary").try_cast("long"),
        "phone": _c("phone"),
        "start_date": _c("start_date").try_cast("date"),
        "end_date": _c("end_date").try_cast("date"),
    },
    surrogate_name="dm_person_id",
    flag_name="current_flag",
    hash_name="hash_key",
    carried=(("prev_dm_department_id", "string"), ("start_date_id", "long"), ("end_date_id", "long")),
    finish=_person_finish,
)


def _passcard_expiry():
    return F.coalesce(_c("expires_at").try_cast("long"), F.lit(OPEN_EXPIRY).cast("long"))


PASSCARD = DimensionSpec(
    entity="passcard",
    key_name="passcard_key",
    key=lambda: _c("id").try_cast("long"),
    tracked=lambda: [_c("person_id"), _c("security_id").try_cast("long"),
                     _c("start_date").try_cast("long"), _passcard_expiry()],
    attributes=lambda: {
        "dm_person_id": _c("person_id"),
        "dm_security_id": _c("security_id").try_cast("long"),
        "start_date": _c("start_date").try_cast("long"),
        "expires_at": _passcard_expiry(),
    },
    surrogate_name="dm_passcard_id",
    flag_name="current_flag",
    hash_name="hash",
)

SPECS = {"gate": GATE, "department": DEPARTMENT, "location": LOCATION, "person": PERSON,
         "passcard": PASSCARD}

# Column order of each dimension table.
PERSON_COLUMNS = ["dm_person_id", "person_key", "current_dm_department_id", "prev_dm_department_id",
                  "dm_position_id", "name", "surname", "salary", "phone", "start_date", "start_date_id",
                  "end_date", "end_date_id", START, "effective_end_date", "current_flag", "hash_key"]
PASSCARD_COLUMNS = ["passcard_key", "dm_passcard_id", "dm_person_id", "dm_security_id", "start_date",
                    "expires_at", START, "effective_end_date", "current_flag", "hash"]


def table_columns(entity: str) -> list[str]:
    if entity == "person":
        return PERSON_COLUMNS
    if entity == "passcard":
        return PASSCARD_COLUMNS
    spec = SPECS[entity]
    return [spec.surrogate_name, spec.key_name] + spec.attribute_names() + [
        START, "effective_end_date", spec.flag_name, spec.hash_name]


# ---------------------------------------------------------------- generated

def build_calendar(spark: SparkSession, start: str = "1899-01-01", end: str = "2999-01-01") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive: yyyyMMdd key, year,
    month, day, quarter, full month name, weekday with Sunday = 0, full day
    name, and 1 on Monday to Friday (else 0).

    Rows come from ``spark.range`` over the day count, so the work is spread
    over tasks instead of one generated array.
    """
    days = spark.sql(f"SELECT datediff(DATE'{end}', DATE'{start}') AS n").first()["n"]
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    dates = spark.range(0, days + 1).select(d.alias("d"))
    week_day = (F.dayofweek("d") - 1).cast("long")
    return dates.select(
        F.date_format("d", "yyyyMMdd").cast("long").alias("id"),
        F.year("d").cast("long").alias("year"),
        F.month("d").cast("long").alias("month"),
        F.dayofmonth("d").cast("long").alias("day"),
        F.quarter("d").cast("long").alias("quarter"),
        F.date_format("d", "MMMM").alias("month_name"),
        week_day.alias("week_day"),
        F.date_format("d", "EEEE").alias("day_name"),
        F.when(week_day.between(1, 5), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("day_is_weekday"),
    )


def build_clock(spark: SparkSession) -> DataFrame:
    """One row per second of the day: HHmmss key, hours, minutes, seconds."""
    s = F.col("id")
    h, m, sec = (s / 3600).cast("long"), ((s % 3600) / 60).cast("long"), (s % 60).cast("long")
    return spark.range(0, 86400).select(
        F.format_string("%02d%02d%02d", h, m, sec).alias("id"),
        h.alias("hours"), m.alias("minutes"), sec.alias("seconds"))


# ---------------------------------------------------------------- seeded

# Status lookup: id, access-control status code, description (as recorded).
STATUS_ROWS = [(1, 200, "Successfuly"), (2, 203, "Successfuly(biometric failed)"),
               (3, 401, "Access Denied"), (4, 402, "Biometric failed(card ok)"), (5, 404, "Unknown Error")]
# Direction lookup: id, value.
DIRECTION_ROWS = [(1, "in"), (2, "out")]
# Position lookup: id, name (as recorded).
POSITION_ROWS = [(1, "Developer"), (2, "QA"), (3, "Architect"), (4, "Project Manager"),
                 (5, "Englist Teacher"), (6, "Salesforce"), (7, "DevOps"), (8, "AQA")]
# Security levels: id, parent id, name (leading space as recorded), description, biometric check.
SECURITY_ROWS = [("1", "1", " security_1", "SEO", "TRUE"), ("2", "2", " security_2", "office management", "TRUE"),
                 ("3", "3", " security_3", "workers", "FALSE")]
# Buildings: id, storeys, country, state, city, street, apartment number.
BUILDING_ROWS = [(1, 10, "US", "Oregon", "Portland", "Heron Way", "50B"),
                 (2, 7, "US", "Pennsylvania", "ANALOMINK", "Bloomfield Way", "780")]

SEEDS = {
    "cl_status": (STATUS_ROWS, "id long, status_code long, description string"),
    "cl_direction": (DIRECTION_ROWS, "id long, value string"),
    "dm_position": (POSITION_ROWS, "id long, name string"),
    "dm_security": (SECURITY_ROWS, "id string, parent_id string, name string, description string, "
                                   "biometric_verification string"),
    "dm_building": (BUILDING_ROWS, "id long, storey long, country string, state string, city string, "
                                   "street string, apartment_number string"),
}


def seed_dimension(spark: SparkSession, name: str) -> DataFrame:
    """A seeded lookup table (a handful of fixed rows, safe to broadcast)."""
    rows, schema = SEEDS[name]
    return F.broadcast(spark.createDataFrame(rows, schema))
