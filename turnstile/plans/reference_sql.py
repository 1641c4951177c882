"""Reference SQL for DuckDB, stating what core jobs return.

Each constant is one SQL statement over views named like the input tables
(``passage_messages``, ``gate_snapshots``, ...).  They restate the jobs'
rules in plain SQL, independently of the Spark code, and the test suite
compares the two.  Timestamps here are zone-less UTC.
"""

from __future__ import annotations

INT32 = "BETWEEN -2147483648 AND 2147483647"


def _int_field(name: str) -> str:
    return (f"CASE WHEN is_object THEN CASE WHEN json_type(payload, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CASE WHEN TRY_CAST(json_extract_string(payload, '$.{name}') AS HUGEINT) {INT32} "
            f"THEN CAST(json_extract_string(payload, '$.{name}') AS BIGINT) END END END AS {name}")


# Every message with typed passage fields (see parse_passage_messages).
PARSED = f"""
SELECT message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, payload, is_object,
  CASE WHEN is_object THEN CASE WHEN json_type(payload, '$.id') = 'VARCHAR'
       THEN json_extract_string(payload, '$.id') END END AS id,
  {_int_field('dm_gate_key')}, {_int_field('dm_passcard_key')},
  {_int_field('dm_status_id')}, {_int_field('dm_direction_id')},
  CASE WHEN regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})? UTC')
         THEN TRY_CAST(left(ts_text, length(ts_text) - 4) AS TIMESTAMP)
       WHEN regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z')
         THEN TRY_CAST(replace(left(ts_text, length(ts_text) - 1), 'T', ' ') AS TIMESTAMP) END AS timestamp
FROM (
  SELECT *, CASE WHEN is_object THEN CASE WHEN json_type(payload, '$.timestamp') = 'VARCHAR'
         THEN json_extract_string(payload, '$.timestamp') END END AS ts_text
  FROM (SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS is_object
        FROM passage_messages))
"""

CLASSIFIED = f"""
SELECT *, reason IS NULL AS accepted FROM (
  SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                 WHEN id IS NULL OR id = '' THEN 'bad_id'
                 WHEN dm_gate_key IS NULL OR dm_gate_key = 0 THEN 'bad_gate_key'
                 WHEN dm_passcard_key IS NULL OR dm_passcard_key = 0 THEN 'bad_card_key' END AS reason
  FROM ({PARSED}))
"""

PASSAGES = f"""
SELECT * FROM ({CLASSIFIED}) WHERE accepted
QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time, message_id) = 1
"""


def _hash(*values: str) -> str:
    parts = ", ".join(f"coalesce(CAST(length(CAST({v} AS VARCHAR)) AS VARCHAR) || ':' || CAST({v} AS VARCHAR), 'N')"
                      for v in values)
    return f"sha256(concat_ws('|', {parts}))"


EPOCH = "CAST(regexp_extract(file_name, '([0-9]+)[^0-9]*$', 1) AS BIGINT)"


def _versions(entity: str, table: str, key_expr: str, key: str, cells: dict[str, str], tracked: list[str],
              hash_name: str, flag: str, surrogate: str, where: str = "TRUE") -> str:
    """Type 2 versions of one entity: lines collapse per key and file (greatest
    hash), files apply in export order, a version opens where the hash
    differs from the key's previous file that held it."""
    sel = ", ".join(f"{expr} AS {name}" for name, expr in cells.items())
    arg = "arg_max({" + ", ".join(f"'{name}': {name}" for name in cells) + f"}}, {hash_name}) AS cells"
    unpacked = ", ".join(f"cells.{name} AS {name}" for name in cells)
    start = "make_timestamp(epoch * 1000000)"
    return f"""
SELECT {_hash(f"'{entity}'", key, f"strftime(effective_start_date, '%Y-%m-%d %H:%M:%S.%f')")} AS {surrogate},
       {key}, {unpacked}, effective_start_date, effective_end_date,
       CASE WHEN effective_end_date IS NULL THEN 'Y' ELSE 'N' END AS {flag}, {hash_name}
FROM (
  SELECT *, lead(effective_start_date) OVER (PARTITION BY {key} ORDER BY effective_start_date) AS effective_end_date
  FROM (
    SELECT *, {start} AS effective_start_date FROM (
      SELECT *, lag({hash_name}) OVER (PARTITION BY {key} ORDER BY epoch, file_name) AS prev_hash
      FROM (SELECT {key}, epoch, file_name, max({hash_name}) AS {hash_name}, {arg}
            FROM (SELECT file_name, {EPOCH} AS epoch, {key_expr} AS {key}, {sel}, {_hash(*tracked)} AS {hash_name}
                  FROM {table} WHERE {where})
            WHERE {key} IS NOT NULL
            GROUP BY {key}, epoch, file_name))
    WHERE prev_hash IS NULL OR prev_hash <> {hash_name}))
"""


GATE_VERSIONS = _versions(
    "gate", "gate_snapshots", "id", "gate_key",
    {"contact_information": "contact_information", "state": "state", "throughput": "throughput"},
    ["contact_information", "state", "throughput"], "hash_id", "flag", "dm_gate_id")

DEPARTMENT_VERSIONS = _versions(
    "department", "department_snapshots", "id", "department_key",
    {"dm_building_id": "building_id", "name": "name", "description": "description", "parent_id": "parent_id"},
    ["building_id", "name", "description", "parent_id"], "hash_key", "current_flag", "dm_department_id")

LOCATION_VERSIONS = _versions(
    "location", "location_snapshots", "id", "location_key",
    {"dm_building_id": "building_id", "dm_security_id": "security_id", "dm_gate_id": "gate_id",
     "room_number": "TRY_CAST(room_number AS BIGINT)", "floor": "TRY_CAST(floor AS BIGINT)",
     "description": "description"},
    ["building_id", "security_id", "gate_id", "room_number", "floor", "description"], "hash_id", "flag",
    "dm_location_id")

_EXPIRY = "coalesce(TRY_CAST(expires_at AS BIGINT), 29990101)"
PASSCARD_VERSIONS = _versions(
    "passcard", "passcard_batches", "TRY_CAST(id AS BIGINT)", "passcard_key",
    {"dm_person_id": "person_id", "dm_security_id": "TRY_CAST(security_id AS BIGINT)",
     "start_date": "TRY_CAST(start_date AS BIGINT)", "expires_at": _EXPIRY},
    ["person_id", "CAST(TRY_CAST(security_id AS BIGINT) AS VARCHAR)",
     "CAST(TRY_CAST(start_date AS BIGINT) AS VARCHAR)", f"CAST({_EXPIRY} AS VARCHAR)"],
    "hash", "current_flag", "dm_passcard_id",
    where="person_id IN (SELECT id FROM person_snapshots WHERE id IS NOT NULL)")

_PERSON_BASE = _versions(
    "person", "person_snapshots", "id", "person_key",
    {"current_dm_department_id": "department_id", "dm_position_id": "position_id", "name": "name",
     "surname": "surname", "salary": "TRY_CAST(salary AS BIGINT)", "phone": "phone",
     "start_date": "TRY_CAST(start_date AS DATE)", "end_date": "TRY_CAST(end_date AS DATE)"},
    ["department_id", "position_id", "name", "surname", "salary", "phone", "start_date", "end_date"],
    "hash_key", "current_flag", "dm_person_id")

# Person versions with the previous department (type 3): at each change of
# department the old value is remembered and carried until the next change.
PERSON_VERSIONS = f"""
SELECT dm_person_id, person_key, current_dm_department_id,
       last_value(marker IGNORE NULLS) OVER (PARTITION BY person_key ORDER BY effective_start_date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW).v AS prev_dm_department_id,
       dm_position_id, name, surname, salary, phone, start_date,
       CAST(strftime(start_date, '%Y%m%d') AS BIGINT) AS start_date_id, end_date,
       CAST(strftime(end_date, '%Y%m%d') AS BIGINT) AS end_date_id,
       effective_start_date, effective_end_date, current_flag, hash_key
FROM (
  SELECT *, CASE WHEN rn = 1 THEN {{'v': CAST(NULL AS VARCHAR)}}
                 WHEN prior IS DISTINCT FROM current_dm_department_id THEN {{'v': prior}} END AS marker
  FROM (SELECT *, lag(current_dm_department_id) OVER (PARTITION BY person_key ORDER BY effective_start_date) AS prior,
               row_number() OVER (PARTITION BY person_key ORDER BY effective_start_date) AS rn
        FROM ({_PERSON_BASE})))
"""

STAGED_FACTS = f"""
SELECT p.id, p.dm_gate_key, g.dm_gate_id, p.dm_passcard_key, c.dm_passcard_id, p.dm_status_id, p.dm_direction_id,
       p.timestamp, CAST(strftime(p.timestamp, '%Y%m%d') AS BIGINT) AS dm_date_id,
       strftime(p.timestamp, '%H%M%S') AS dm_time_id
FROM ({PASSAGES}) p
LEFT JOIN ({GATE_VERSIONS}) g ON g.gate_key = CAST(p.dm_gate_key AS VARCHAR)
  AND g.effective_start_date <= p.timestamp AND (g.effective_end_date IS NULL OR p.timestamp < g.effective_end_date)
LEFT JOIN ({PASSCARD_VERSIONS}) c ON c.passcard_key = p.dm_passcard_key
  AND c.effective_start_date <= p.timestamp AND (c.effective_end_date IS NULL OR p.timestamp < c.effective_end_date)
"""

FACTS = f"""
SELECT * FROM ({STAGED_FACTS})
WHERE timestamp IS NOT NULL AND dm_status_id IS NOT NULL AND dm_direction_id IS NOT NULL
  AND dm_gate_id IS NOT NULL AND dm_passcard_id IS NOT NULL
"""

# ---------------------------------------------------------------- queries

PARSE_PASSAGE_MESSAGES = f"""
SELECT message_id, publish_time, is_object, id, dm_gate_key, dm_passcard_key, dm_status_id, dm_direction_id, timestamp
FROM ({PARSED})
"""

SPLIT_VALID_PASSAGES = f"SELECT message_id, publish_time, accepted, reason FROM ({CLASSIFIED})"

DEAD_LETTER_REJECTS = f"SELECT message_id, publish_time, id, payload, reason FROM ({CLASSIFIED}) WHERE NOT accepted"

LOAD_GATE_DIMENSION = GATE_VERSIONS
LOAD_DEPARTMENT_DIMENSION = DEPARTMENT_VERSIONS
LOAD_LOCATION_DIMENSION = LOCATION_VERSIONS
LOAD_PASSCARD_DIMENSION = f"""
SELECT passcard_key, dm_passcard_id, dm_person_id, dm_security_id, start_date, expires_at,
       effective_start_date, effective_end_date, current_flag, hash FROM ({PASSCARD_VERSIONS})
"""
LOAD_PERSON_DIMENSION = PERSON_VERSIONS

ENRICH_PASSAGE_FACTS = FACTS

FACT_ERROR_ROWS = f"""
SELECT id, dm_gate_key, dm_passcard_key, dm_status_id, dm_direction_id, timestamp,
  CASE WHEN timestamp IS NULL THEN 'null_timestamp' WHEN dm_status_id IS NULL THEN 'null_status'
       WHEN dm_direction_id IS NULL THEN 'null_direction' WHEN dm_gate_id IS NULL THEN 'unresolved_gate'
       ELSE 'unresolved_card' END AS cause
FROM ({STAGED_FACTS})
WHERE timestamp IS NULL OR dm_status_id IS NULL OR dm_direction_id IS NULL OR dm_gate_id IS NULL
   OR dm_passcard_id IS NULL
"""

GATE_VERSION_HOURLY_PASSAGES = f"""
SELECT g.dm_gate_id, g.gate_key, date_trunc('hour', p.timestamp) AS hour_start, count(*) AS passages
FROM ({PASSAGES}) p
JOIN ({GATE_VERSIONS}) g ON g.gate_key = CAST(p.dm_gate_key AS VARCHAR)
  AND g.effective_start_date <= p.timestamp AND (g.effective_end_date IS NULL OR p.timestamp < g.effective_end_date)
GROUP BY ALL
"""

REFRESH_GATE_THROUGHPUT_MART = f"""
SELECT dm_gate_id, CAST(dm_gate_key AS VARCHAR) AS gate_key, date_trunc('minute', timestamp) AS timestamp,
       count(*) AS throughput, CAST(strftime(date_trunc('minute', timestamp), '%Y%m%d') AS BIGINT) AS dm_date_id
FROM ({FACTS}) GROUP BY ALL
"""

STATUS_DIRECTION_DAILY = f"""
SELECT dm_date_id,
  CASE dm_status_id WHEN 1 THEN 200 WHEN 2 THEN 203 WHEN 3 THEN 401 WHEN 4 THEN 402 WHEN 5 THEN 404 END AS status_code,
  CASE dm_direction_id WHEN 1 THEN 'in' WHEN 2 THEN 'out' END AS direction,
  count(*) AS passages, count(DISTINCT dm_passcard_key) AS cards
FROM ({FACTS}) GROUP BY ALL
"""

REJECT_REASON_DAILY = f"""
SELECT CAST(publish_time AS DATE) AS publish_date, reason, count(*) AS messages,
       count(DISTINCT message_id) AS distinct_messages, count(DISTINCT payload) AS distinct_payloads
FROM ({CLASSIFIED}) WHERE NOT accepted GROUP BY ALL
"""

REDELIVERED_MESSAGES = f"""
SELECT id, count(*) AS deliveries, count(DISTINCT message_id) AS distinct_messages,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM ({PARSED}) WHERE id IS NOT NULL AND id <> '' GROUP BY id HAVING count(*) > 1
"""

TOP_CARDS_PER_GATE = f"""
SELECT gate_key, CAST(card_rank AS INTEGER) AS card_rank, dm_passcard_key, passages FROM (
  SELECT *, row_number() OVER (PARTITION BY gate_key ORDER BY passages DESC, dm_passcard_key) AS card_rank
  FROM (SELECT CAST(dm_gate_key AS VARCHAR) AS gate_key, dm_passcard_key, count(*) AS passages
        FROM ({FACTS}) GROUP BY ALL))
WHERE card_rank <= 3
"""

ANTI_PASSBACK_VIOLATIONS = f"""
SELECT id, dm_passcard_key, timestamp, dm_direction_id, prev_id, prev_timestamp FROM (
  SELECT *, lag(id) OVER w AS prev_id, lag(timestamp) OVER w AS prev_timestamp,
         lag(dm_direction_id) OVER w AS prev_direction
  FROM ({FACTS}) WHERE dm_status_id IN (1, 2)
  WINDOW w AS (PARTITION BY dm_passcard_key ORDER BY timestamp, id))
WHERE prev_id IS NOT NULL AND dm_direction_id = prev_direction
"""

CARD_VISIT_SESSIONS = f"""
SELECT dm_passcard_key, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS passages,
       count(DISTINCT dm_gate_key) AS gates, count(*) FILTER (WHERE dm_status_id IN (1, 2)) AS granted
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) > 14400000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY dm_passcard_key ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, lag(timestamp) OVER (PARTITION BY dm_passcard_key ORDER BY timestamp, id) AS prev FROM ({FACTS})))
GROUP BY dm_passcard_key, session_no
"""

DENIED_ACCESS_BURSTS = f"""
SELECT dm_passcard_key, min(timestamp) AS burst_start, max(timestamp) AS burst_end, count(*) AS attempts,
       count(DISTINCT dm_gate_key) AS gates
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) > 120000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY dm_passcard_key ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS chain_no
  FROM (SELECT *, lag(timestamp) OVER (PARTITION BY dm_passcard_key ORDER BY timestamp, id) AS prev
        FROM ({FACTS}) WHERE dm_status_id IN (3, 4)))
GROUP BY dm_passcard_key, chain_no HAVING count(*) >= 3
"""

# Query name -> reference SQL.
BY_QUERY = {
    "parse_passage_messages": PARSE_PASSAGE_MESSAGES,
    "split_valid_passages": SPLIT_VALID_PASSAGES,
    "load_gate_dimension": LOAD_GATE_DIMENSION,
    "load_department_dimension": LOAD_DEPARTMENT_DIMENSION,
    "load_location_dimension": LOAD_LOCATION_DIMENSION,
    "load_passcard_dimension": LOAD_PASSCARD_DIMENSION,
    "load_person_dimension": LOAD_PERSON_DIMENSION,
    "enrich_passage_facts": ENRICH_PASSAGE_FACTS,
    "fact_error_rows": FACT_ERROR_ROWS,
    "gate_version_hourly_passages": GATE_VERSION_HOURLY_PASSAGES,
    "refresh_gate_throughput_mart": REFRESH_GATE_THROUGHPUT_MART,
    "status_direction_daily": STATUS_DIRECTION_DAILY,
    "reject_reason_daily": REJECT_REASON_DAILY,
    "redelivered_messages": REDELIVERED_MESSAGES,
    "top_cards_per_gate": TOP_CARDS_PER_GATE,
    "anti_passback_violations": ANTI_PASSBACK_VIOLATIONS,
    "card_visit_sessions": CARD_VISIT_SESSIONS,
    "denied_access_bursts": DENIED_ACCESS_BURSTS,
}

# ---------------------------------------------------------------- more queries

CHECK_MESSAGE_CONTRACT = f"""
SELECT message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, violation IS NULL AS conforms, violation FROM (
  SELECT *, CASE WHEN NOT is_object THEN 'not_object'
    {" ".join(
        f"WHEN json_type(payload, '$.{f}') IS NULL OR json_type(payload, '$.{f}') = 'NULL' THEN 'missing:{f}' "
        + (f"WHEN json_type(payload, '$.{f}') <> 'VARCHAR' THEN 'type:{f}' " if f in ('id', 'timestamp') else
           f"WHEN json_type(payload, '$.{f}') NOT IN ('BIGINT', 'UBIGINT') OR NOT "
           f"(TRY_CAST(json_extract_string(payload, '$.{f}') AS HUGEINT) {INT32}) THEN 'type:{f}' ")
        for f in ('id', 'dm_gate_key', 'dm_passcard_key', 'dm_status_id', 'dm_direction_id', 'timestamp'))}
    END AS violation
  FROM (SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS is_object
        FROM passage_messages))
"""

PARSE_EVENT_TIME = f"""
SELECT message_id, ts_text AS timestamp_text,
  CASE WHEN regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})? UTC')
         THEN TRY_CAST(left(ts_text, length(ts_text) - 4) AS TIMESTAMP)
       WHEN regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z')
         THEN TRY_CAST(replace(left(ts_text, length(ts_text) - 1), 'T', ' ') AS TIMESTAMP) END AS event_time
FROM (SELECT message_id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN
        CASE WHEN json_type(payload, '$.timestamp') = 'VARCHAR' THEN json_extract_string(payload, '$.timestamp') END END AS ts_text
      FROM passage_messages)
WHERE ts_text IS NOT NULL
"""

DATE_TIME_KEYS = f"""
SELECT message_id, timestamp, CAST(strftime(timestamp, '%Y%m%d') AS BIGINT) AS dm_date_id,
       strftime(timestamp, '%H%M%S') AS dm_time_id
FROM ({PARSED}) WHERE timestamp IS NOT NULL
"""

SINCE_HIGH_WATER = f"""
SELECT message_id, id, dm_gate_key, dm_passcard_key, dm_status_id, dm_direction_id, timestamp
FROM ({CLASSIFIED}) WHERE accepted AND timestamp > TIMESTAMP '2026-03-20 00:00:00'
"""

_TIMED_PASSAGES = f"""
SELECT *, (epoch_us(publish_time) - epoch_us(timestamp)) / 1000000.0 AS lag FROM ({PASSAGES}) WHERE timestamp IS NOT NULL
"""

EVENT_PUBLISH_LAG = f"""
SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS passages, count(*) FILTER (WHERE lag > 3600) AS late_passages,
       count(*) FILTER (WHERE lag < 0) AS early_passages, max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM ({_TIMED_PASSAGES}) GROUP BY ALL
"""

LATE_PASSAGES = f"""
SELECT id, dm_gate_key, dm_passcard_key, timestamp, publish_time, lag AS lag_seconds
FROM ({_TIMED_PASSAGES}) WHERE lag > 86400
"""

TRACKED_ROW_HASH = f"""
SELECT file_name, id AS gate_key, {_hash('contact_information', 'state', 'throughput')} AS hash_id FROM gate_snapshots
"""

VERSION_SURROGATE_KEY = f"""
SELECT file_name, gate_key, effective_start_date,
       {_hash("'gate'", 'gate_key', "strftime(effective_start_date, '%Y-%m-%d %H:%M:%S.%f')")} AS surrogate
FROM (SELECT DISTINCT file_name, id AS gate_key, make_timestamp({EPOCH} * 1000000) AS effective_start_date
      FROM gate_snapshots)
"""

ROOM_ZONE = """
SELECT file_name, id AS location_key, room_number, derived_floor,
  CASE derived_floor WHEN 1 THEN 'Hall' WHEN 2 THEN 'Back Yard' WHEN 3 THEN 'Developers Zone' WHEN 4 THEN 'Kitchen'
       WHEN 5 THEN 'Meeting Room' END AS zone,
  TRY_CAST(floor AS BIGINT) = derived_floor AS floor_matches
FROM (SELECT *, TRY_CAST(room_number AS BIGINT) AS room_number_i,
             CASE WHEN TRY_CAST(room_number AS BIGINT) BETWEEN 101 AND 599
                  THEN TRY_CAST(room_number AS BIGINT) // 100 END AS derived_floor
      FROM location_snapshots) t(file_name, id, building_id, security_id, gate_id, room_number_text, floor, description,
                                  room_number, derived_floor)
"""

FORMAT_PHONE = """
SELECT file_name, id AS person_key, phone,
  CASE WHEN phone IS NULL THEN NULL WHEN length(d) = 10
       THEN substr(d, 1, 3) || '-' || substr(d, 4, 3) || '-' || substr(d, 7, 4) END AS formatted_phone,
  CASE WHEN phone IS NULL THEN NULL WHEN length(d) = 10
       THEN NOT contains(substr(d, 4, 3), '9') AND substr(d, 4, 3) <> '000'
            AND NOT (substr(d, 7, 1) = substr(d, 8, 1) AND substr(d, 8, 1) = substr(d, 9, 1)
                     AND substr(d, 9, 1) = substr(d, 10, 1))
       ELSE false END AS phone_valid
FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM person_snapshots)
"""

LATEST_CARD_PER_KEY = f"""
SELECT passcard_key, r.file_name, r.person_id, r.security_id, r.start_date, r.expires_at, lines_seen FROM (
SELECT id AS passcard_key, arg_max({{'file_name': file_name, 'person_id': person_id, 'security_id': security_id,
       'start_date': start_date, 'expires_at': expires_at}}, k) AS r, count(*) AS lines_seen
FROM (SELECT *, ({EPOCH}, {_hash('person_id', 'security_id', 'start_date', 'expires_at')}) AS k FROM passcard_batches)
GROUP BY id)
"""

CONFORM_PASSCARD_COLUMNS = """
SELECT file_name, TRY_CAST(id AS BIGINT) AS passcard_key, person_id AS dm_person_id,
       TRY_CAST(security_id AS BIGINT) AS dm_security_id, TRY_CAST(start_date AS BIGINT) AS start_date,
       coalesce(TRY_CAST(expires_at AS BIGINT), 29990101) AS expires_at
FROM passcard_batches
"""

STAGE_PERSON_RUN = f"""
SELECT person_key, r.department_id, r.position_id, r.name, r.surname, r.salary, r.phone, r.start_date, r.end_date,
       hash_key FROM (
SELECT id AS person_key, arg_max({{'department_id': department_id, 'position_id': position_id, 'name': name,
       'surname': surname, 'salary': salary, 'phone': phone, 'start_date': start_date, 'end_date': end_date}}, h) AS r,
       max(h) AS hash_key
FROM (SELECT *, {_hash('department_id', 'position_id', 'name', 'surname', 'salary', 'phone', 'start_date', 'end_date')} AS h
      FROM person_snapshots WHERE file_name = 'persons/persons_1771653600_updated_1772949600.csv' AND id IS NOT NULL)
GROUP BY id)
"""

DETECT_SNAPSHOT_CHANGES = f"""
SELECT file_name, gate_key,
  CASE WHEN prev IS NULL THEN 'new' WHEN prev <> hash_id THEN 'changed' ELSE 'unchanged' END AS change
FROM (SELECT *, lag(hash_id) OVER (PARTITION BY gate_key ORDER BY epoch, file_name) AS prev
      FROM (SELECT file_name, {EPOCH} AS epoch, id AS gate_key,
                   max({_hash('contact_information', 'state', 'throughput')}) AS hash_id
            FROM gate_snapshots WHERE id IS NOT NULL GROUP BY ALL))
"""

DIMENSION_AS_OF_SNAPSHOT = f"""
SELECT gate_key, dm_gate_id, contact_information, state, throughput, effective_start_date FROM ({GATE_VERSIONS})
WHERE effective_start_date <= TIMESTAMP '2026-03-20 00:00:00'
  AND (effective_end_date IS NULL OR TIMESTAMP '2026-03-20 00:00:00' < effective_end_date)
"""

SALARY_CHANGE_LOG = f"""
SELECT person_key, effective_start_date, old_salary, salary AS new_salary, salary - old_salary AS change_amount
FROM (SELECT *, lag(salary) OVER w AS old_salary, row_number() OVER w AS rn FROM ({PERSON_VERSIONS})
      WINDOW w AS (PARTITION BY person_key ORDER BY effective_start_date))
WHERE rn > 1 AND old_salary IS DISTINCT FROM salary
"""

DIMENSION_CHANGE_LOG = f"""
SELECT location_key, effective_start_date, list_filter([
    CASE WHEN dm_building_id IS DISTINCT FROM p_b THEN 'dm_building_id' END,
    CASE WHEN dm_security_id IS DISTINCT FROM p_s THEN 'dm_security_id' END,
    CASE WHEN dm_gate_id IS DISTINCT FROM p_g THEN 'dm_gate_id' END,
    CASE WHEN room_number IS DISTINCT FROM p_r THEN 'room_number' END,
    CASE WHEN floor IS DISTINCT FROM p_f THEN 'floor' END,
    CASE WHEN description IS DISTINCT FROM p_d THEN 'description' END], lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT *, lag(dm_building_id) OVER w AS p_b, lag(dm_security_id) OVER w AS p_s, lag(dm_gate_id) OVER w AS p_g,
             lag(room_number) OVER w AS p_r, lag(floor) OVER w AS p_f, lag(description) OVER w AS p_d,
             row_number() OVER w AS rn
      FROM ({LOCATION_VERSIONS}) WINDOW w AS (PARTITION BY location_key ORDER BY effective_start_date))
WHERE rn > 1
"""

RESOLVE_PARENT_SURROGATE = f"""
SELECT p.dm_person_id, p.person_key, p.current_dm_department_id AS department_key, d.dm_department_id
FROM ({PERSON_VERSIONS}) p LEFT JOIN ({DEPARTMENT_VERSIONS}) d
  ON d.department_key = p.current_dm_department_id AND d.current_flag = 'Y'
"""

PASSCARD_EXPIRY_WINDOW = f"""
SELECT passcard_key, dm_person_id, expires_at,
       CAST(date_diff('day', DATE '2026-03-31', strptime(CAST(expires_at AS VARCHAR), '%Y%m%d')::DATE) AS INTEGER) AS days_left
FROM ({PASSCARD_VERSIONS}) WHERE current_flag = 'Y' AND expires_at BETWEEN 20260401 AND 20260430
"""

CARD_HOLDER_DIRECTORY = f"""
SELECT c.passcard_key, c.dm_person_id AS person_key, p.name, p.surname, p.current_dm_department_id AS department_key,
  CASE p.dm_position_id WHEN '1' THEN 'Developer' WHEN '2' THEN 'QA' WHEN '3' THEN 'Architect'
       WHEN '4' THEN 'Project Manager' WHEN '5' THEN 'Englist Teacher' WHEN '6' THEN 'Salesforce' WHEN '7' THEN 'DevOps'
       WHEN '8' THEN 'AQA' END AS position_name, c.dm_security_id, c.expires_at
FROM ({PASSCARD_VERSIONS}) c LEFT JOIN ({PERSON_VERSIONS}) p ON p.person_key = c.dm_person_id AND p.current_flag = 'Y'
WHERE c.current_flag = 'Y'
"""

GATE_LOCATION_DIRECTORY = f"""
SELECT l.location_key, l.dm_gate_id AS gate_key, g.gate_key IS NOT NULL AS gate_known, g.state AS gate_state,
       g.throughput AS capacity, l.dm_building_id, l.dm_security_id, l.room_number, l.floor, l.description
FROM ({LOCATION_VERSIONS}) l LEFT JOIN ({GATE_VERSIONS}) g ON g.gate_key = l.dm_gate_id AND g.flag = 'Y'
WHERE l.flag = 'Y'
"""

BY_QUERY.update({
    "check_message_contract": CHECK_MESSAGE_CONTRACT,
    "parse_event_time": PARSE_EVENT_TIME,
    "date_time_keys": DATE_TIME_KEYS,
    "since_high_water": SINCE_HIGH_WATER,
    "event_publish_lag": EVENT_PUBLISH_LAG,
    "late_passages": LATE_PASSAGES,
    "tracked_row_hash": TRACKED_ROW_HASH,
    "version_surrogate_key": VERSION_SURROGATE_KEY,
    "room_zone": ROOM_ZONE,
    "format_phone": FORMAT_PHONE,
    "latest_card_per_key": LATEST_CARD_PER_KEY,
    "conform_passcard_columns": CONFORM_PASSCARD_COLUMNS,
    "stage_person_run": STAGE_PERSON_RUN,
    "detect_snapshot_changes": DETECT_SNAPSHOT_CHANGES,
    "dimension_as_of_snapshot": DIMENSION_AS_OF_SNAPSHOT,
    "salary_change_log": SALARY_CHANGE_LOG,
    "dimension_change_log": DIMENSION_CHANGE_LOG,
    "resolve_parent_surrogate": RESOLVE_PARENT_SURROGATE,
    "passcard_expiry_window": PASSCARD_EXPIRY_WINDOW,
    "card_holder_directory": CARD_HOLDER_DIRECTORY,
    "gate_location_directory": GATE_LOCATION_DIRECTORY,
})

# ---------------------------------------------------------------- fact reports

LOOKUP_GATE_AS_OF = f"""
SELECT p.id, p.dm_gate_key, p.timestamp, g.dm_gate_id FROM ({PASSAGES}) p
LEFT JOIN ({GATE_VERSIONS}) g ON g.gate_key = CAST(p.dm_gate_key AS VARCHAR)
  AND g.effective_start_date <= p.timestamp AND (g.effective_end_date IS NULL OR p.timestamp < g.effective_end_date)
"""

LOOKUP_CURRENT_GATE = f"""
SELECT p.id, p.dm_gate_key, p.timestamp, g.dm_gate_id FROM ({PASSAGES}) p
LEFT JOIN ({GATE_VERSIONS}) g ON g.gate_key = CAST(p.dm_gate_key AS VARCHAR) AND g.flag = 'Y'
"""

PERSON_DEPARTMENT_AS_OF = f"""
SELECT f.id, f.timestamp, c.dm_person_id AS person_key, p.dm_person_id, p.current_dm_department_id AS department_key
FROM ({FACTS}) f JOIN ({PASSCARD_VERSIONS}) c ON c.dm_passcard_id = f.dm_passcard_id
LEFT JOIN ({PERSON_VERSIONS}) p ON p.person_key = c.dm_person_id
  AND p.effective_start_date <= f.timestamp AND (p.effective_end_date IS NULL OR f.timestamp < p.effective_end_date)
"""

DEPARTMENT_DAILY_PASSAGES = f"""
SELECT pd.department_key, f.dm_date_id, count(*) AS passages, count(DISTINCT pd.person_key) AS persons,
       count(*) FILTER (WHERE f.dm_status_id IN (1, 2)) AS granted
FROM ({PERSON_DEPARTMENT_AS_OF}) pd JOIN ({FACTS}) f ON f.id = pd.id
WHERE pd.department_key IS NOT NULL GROUP BY ALL
"""

CARD_OUTSIDE_VALIDITY = f"""
SELECT f.id, f.dm_passcard_key, f.dm_date_id, c.start_date, c.expires_at,
  CASE WHEN f.dm_date_id > c.expires_at THEN 'expired' ELSE 'not_started' END AS issue
FROM ({FACTS}) f JOIN ({PASSCARD_VERSIONS}) c ON c.dm_passcard_id = f.dm_passcard_id
WHERE f.dm_status_id IN (1, 2) AND (f.dm_date_id > c.expires_at OR f.dm_date_id < c.start_date)
"""

PERSON_DAILY_ATTENDANCE = f"""
SELECT person_key, dm_date_id, first_in, last_out,
  CASE WHEN last_out > first_in THEN (epoch_us(last_out) - epoch_us(first_in)) // 1000000 END AS span_seconds, passages
FROM (SELECT pd.person_key, f.dm_date_id, min(f.timestamp) FILTER (WHERE f.dm_direction_id = 1) AS first_in,
             max(f.timestamp) FILTER (WHERE f.dm_direction_id = 2) AS last_out, count(*) AS passages
      FROM ({PERSON_DEPARTMENT_AS_OF}) pd JOIN ({FACTS}) f ON f.id = pd.id
      WHERE pd.person_key IS NOT NULL AND f.dm_status_id IN (1, 2) GROUP BY ALL)
"""

WEEKEND_PASSAGES = f"""
SELECT CAST(dm_gate_key AS VARCHAR) AS gate_key, dm_date_id, count(*) AS passages,
       count(DISTINCT dm_passcard_key) AS cards
FROM ({FACTS}) WHERE dm_status_id IN (1, 2)
  AND dayofweek(strptime(CAST(dm_date_id AS VARCHAR), '%Y%m%d')) IN (0, 6) GROUP BY ALL
"""

GATE_WEEKDAY_HOUR_PROFILE = f"""
SELECT gate_key, week_day, hour, passages, days, passages / days AS avg_passages FROM (
  SELECT CAST(dm_gate_key AS VARCHAR) AS gate_key,
         CAST(dayofweek(strptime(CAST(dm_date_id AS VARCHAR), '%Y%m%d')) AS BIGINT) AS week_day,
         CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS passages
  FROM ({FACTS}) WHERE dm_date_id BETWEEN 20260301 AND 20260331 GROUP BY ALL) x
JOIN (SELECT CAST(dayofweek(d) AS BIGINT) AS wd, CAST(count(*) AS INTEGER) AS days
      FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d) GROUP BY ALL) c ON c.wd = x.week_day
"""

GATE_CLOSED_PASSAGES = f"""
SELECT g.dm_gate_id, g.gate_key, lower(trim(g.state)) AS state_normalized, count(*) AS passages,
       count(*) FILTER (WHERE f.dm_status_id IN (1, 2)) AS granted
FROM ({FACTS}) f JOIN ({GATE_VERSIONS}) g ON g.dm_gate_id = f.dm_gate_id
WHERE lower(trim(g.state)) IN ('maintenance', 'closed') GROUP BY ALL
"""

GATE_CAPACITY_BREACHES = f"""
SELECT t.dm_gate_id, t.gate_key, t.timestamp, t.throughput, TRY_CAST(trim(g.throughput) AS BIGINT) AS capacity,
       t.throughput - TRY_CAST(trim(g.throughput) AS BIGINT) AS excess
FROM ({REFRESH_GATE_THROUGHPUT_MART}) t JOIN ({GATE_VERSIONS}) g ON g.dm_gate_id = t.dm_gate_id
WHERE t.throughput > TRY_CAST(trim(g.throughput) AS BIGINT)
"""

REFRESH_GATE_ANALYSIS_MART = f"""
SELECT d.gate_key, d.dm_date_id, passages, granted, denied, errors, entries, exits, distinct_cards,
       coalesce(peak_minute, 0) AS peak_minute, coalesce(minutes_over_capacity, 0) AS minutes_over_capacity
FROM (SELECT CAST(dm_gate_key AS VARCHAR) AS gate_key, dm_date_id, count(*) AS passages,
             count(*) FILTER (WHERE dm_status_id IN (1, 2)) AS granted,
             count(*) FILTER (WHERE dm_status_id IN (3, 4)) AS denied,
             count(*) FILTER (WHERE dm_status_id = 5) AS errors,
             count(*) FILTER (WHERE dm_direction_id = 1) AS entries,
             count(*) FILTER (WHERE dm_direction_id = 2) AS exits,
             count(DISTINCT dm_passcard_key) AS distinct_cards
      FROM ({FACTS}) GROUP BY ALL) d
LEFT JOIN (SELECT gate_key, dm_date_id, max(n) AS peak_minute, CAST(sum(o) AS BIGINT) AS minutes_over_capacity
           FROM (SELECT t.gate_key, t.dm_date_id, t.timestamp, sum(t.throughput) AS n,
                        count(*) FILTER (WHERE t.throughput > TRY_CAST(trim(g.throughput) AS BIGINT)) AS o
                 FROM ({REFRESH_GATE_THROUGHPUT_MART}) t LEFT JOIN ({GATE_VERSIONS}) g ON g.dm_gate_id = t.dm_gate_id
                 GROUP BY ALL) GROUP BY ALL) m ON m.gate_key = d.gate_key AND m.dm_date_id = d.dm_date_id
"""

HIGH_WATER_MARK = f"""
SELECT 'fact' AS table_name, max(timestamp) AS mark, count(*) AS row_count FROM ({FACTS})
UNION ALL
SELECT 'throughput', max(timestamp), count(*) FROM ({REFRESH_GATE_THROUGHPUT_MART})
"""

CARD_IMPOSSIBLE_TRAVEL = f"""
SELECT dm_passcard_key, prev_id AS first_id, id AS second_id, prev_b AS first_building, building AS second_building,
       (epoch_us(timestamp) - epoch_us(prev_t)) / 1000000.0 AS seconds_apart
FROM (SELECT *, lag(id) OVER w AS prev_id, lag(timestamp) OVER w AS prev_t, lag(building) OVER w AS prev_b
      FROM (SELECT f.*, b.building FROM ({FACTS}) f
            LEFT JOIN (SELECT dm_gate_id AS gk, min(dm_building_id) AS building FROM ({LOCATION_VERSIONS})
                       WHERE flag = 'Y' GROUP BY ALL) b ON b.gk = CAST(f.dm_gate_key AS VARCHAR)
            WHERE f.dm_status_id IN (1, 2))
      WINDOW w AS (PARTITION BY dm_passcard_key ORDER BY timestamp, id))
WHERE building IS NOT NULL AND prev_b IS NOT NULL AND building <> prev_b
  AND (epoch_us(timestamp) - epoch_us(prev_t)) / 1000000.0 <= 300
"""

SITE_OCCUPANCY_HOURLY = f"""
SELECT h.hour_start, count(g.dm_passcard_key) AS occupants
FROM range(TIMESTAMP '2026-03-01 00:00:00', TIMESTAMP '2026-03-31 00:00:00', INTERVAL 1 HOUR) h(hour_start)
LEFT JOIN (
  SELECT dm_passcard_key, CAST(timestamp AS DATE) AS d, timestamp AS t, dm_direction_id AS dir,
         lead(timestamp) OVER (PARTITION BY dm_passcard_key, CAST(timestamp AS DATE) ORDER BY timestamp, id) AS nt
  FROM ({FACTS}) WHERE dm_status_id IN (1, 2)) g
  ON g.dir = 1 AND g.d = CAST(h.hour_start AS DATE) AND g.t < h.hour_start + INTERVAL 1 HOUR
 AND (g.nt IS NULL OR g.nt >= h.hour_start + INTERVAL 1 HOUR)
GROUP BY h.hour_start
"""

DEPARTMENT_HEADCOUNT_AS_OF = f"""
SELECT CAST(d AS DATE) AS as_of_date, current_dm_department_id AS department_key,
       count(DISTINCT person_key) AS headcount
FROM range(TIMESTAMP '2026-03-01 00:00:00', TIMESTAMP '2026-04-01 00:00:00', INTERVAL 1 DAY) t(d)
JOIN ({PERSON_VERSIONS}) p ON p.effective_start_date <= d AND (p.effective_end_date IS NULL OR d < p.effective_end_date)
WHERE p.current_dm_department_id IS NOT NULL AND (p.end_date IS NULL OR p.end_date >= CAST(d AS DATE))
GROUP BY ALL
"""

ORPHAN_REFERENCES = f"""
WITH p AS ({PASSAGES}),
refs AS (
  SELECT 'person_department' AS relation, department_id AS ref, (SELECT list(id) FROM department_snapshots) AS k
  FROM person_snapshots WHERE department_id IS NOT NULL AND department_id NOT IN
       (SELECT id FROM department_snapshots WHERE id IS NOT NULL)
  UNION ALL SELECT 'passcard_person', person_id, NULL FROM passcard_batches
  WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT id FROM person_snapshots WHERE id IS NOT NULL)
  UNION ALL SELECT 'location_gate', gate_id, NULL FROM location_snapshots
  WHERE gate_id IS NOT NULL AND gate_id NOT IN (SELECT id FROM gate_snapshots WHERE id IS NOT NULL)
  UNION ALL SELECT 'department_parent', parent_id, NULL FROM department_snapshots
  WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM department_snapshots WHERE id IS NOT NULL)
  UNION ALL SELECT 'passage_gate', CAST(dm_gate_key AS VARCHAR), NULL FROM p
  WHERE CAST(dm_gate_key AS VARCHAR) NOT IN (SELECT id FROM gate_snapshots WHERE id IS NOT NULL)
  UNION ALL SELECT 'passage_card', CAST(dm_passcard_key AS VARCHAR), NULL FROM p
  WHERE CAST(dm_passcard_key AS VARCHAR) NOT IN (SELECT id FROM passcard_batches WHERE id IS NOT NULL))
SELECT r.relation, count(DISTINCT ref) AS orphan_values, count(ref) AS orphan_rows
FROM (VALUES ('person_department'), ('passcard_person'), ('location_gate'), ('department_parent'),
             ('passage_gate'), ('passage_card')) r(relation)
LEFT JOIN refs ON refs.relation = r.relation GROUP BY r.relation
"""

ENFORCE_REQUIRED_COLUMNS = """
WITH counts AS (
  SELECT file_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_cells FROM person_snapshots GROUP BY ALL
  UNION ALL SELECT file_name, 'id', count(*) FILTER (WHERE id IS NULL) FROM gate_snapshots GROUP BY ALL
  UNION ALL SELECT file_name, 'id', count(*) FILTER (WHERE id IS NULL) FROM location_snapshots GROUP BY ALL
  UNION ALL SELECT file_name, 'id', count(*) FILTER (WHERE id IS NULL) FROM passcard_batches GROUP BY ALL
  UNION ALL SELECT file_name, 'person_id', count(*) FILTER (WHERE person_id IS NULL) FROM passcard_batches GROUP BY ALL
  UNION ALL SELECT file_name, 'security_id', count(*) FILTER (WHERE security_id IS NULL) FROM passcard_batches GROUP BY ALL
  UNION ALL SELECT file_name, 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM passcard_batches GROUP BY ALL)
SELECT file_name, column_name, null_cells, max(null_cells) OVER (PARTITION BY file_name) = 0 AS file_passes FROM counts
"""

LIST_PENDING_FILES = f"""
SELECT file_name, regexp_extract(file_name, '^([^/]+)/', 1) AS entity, epoch AS export_epoch,
       CAST(row_number() OVER (PARTITION BY regexp_extract(file_name, '^([^/]+)/', 1) ORDER BY epoch, file_name) AS INTEGER)
         AS pending_order
FROM (SELECT DISTINCT file_name, {EPOCH} AS epoch FROM (
        SELECT file_name FROM person_snapshots UNION ALL SELECT file_name FROM department_snapshots
        UNION ALL SELECT file_name FROM gate_snapshots UNION ALL SELECT file_name FROM location_snapshots
        UNION ALL SELECT file_name FROM passcard_batches))
WHERE epoch >= 1773100800
"""

DEPARTMENT_HIERARCHY_PATHS = f"""
WITH RECURSIVE d AS (SELECT department_key AS k, parent_id AS p FROM ({DEPARTMENT_VERSIONS}) WHERE current_flag = 'Y'),
walk(start, cur, chain, nxt, status) AS (
  SELECT k, k, [k], p, CASE WHEN p IS NULL THEN 'ok' END FROM d
  UNION ALL
  SELECT w.start, d.k, list_append(w.chain, d.k), d.p,
         CASE WHEN d.p IS NULL THEN 'ok' END
  FROM walk w JOIN d ON d.k = w.nxt
  WHERE w.status IS NULL AND NOT list_contains(w.chain, d.k)),
ends AS (
  SELECT start, arg_max(chain, len(chain)) AS chain, arg_max(nxt, len(chain)) AS nxt, max(status) AS status
  FROM walk GROUP BY start)
SELECT start AS department_key,
  CASE WHEN status = 'ok' THEN 'ok' WHEN nxt IN (SELECT k FROM d) THEN 'cycle' ELSE 'orphan' END AS status,
  CAST(len(chain) - 1 AS INTEGER) AS depth, list_reverse(chain)[1] AS root_key, list_reverse(chain) AS path
FROM ends
"""

BY_QUERY.update({
    "lookup_gate_as_of": LOOKUP_GATE_AS_OF,
    "lookup_current_gate": LOOKUP_CURRENT_GATE,
    "person_department_as_of": PERSON_DEPARTMENT_AS_OF,
    "department_daily_passages": DEPARTMENT_DAILY_PASSAGES,
    "card_outside_validity": CARD_OUTSIDE_VALIDITY,
    "person_daily_attendance": PERSON_DAILY_ATTENDANCE,
    "weekend_passages": WEEKEND_PASSAGES,
    "gate_weekday_hour_profile": GATE_WEEKDAY_HOUR_PROFILE,
    "gate_closed_passages": GATE_CLOSED_PASSAGES,
    "gate_capacity_breaches": GATE_CAPACITY_BREACHES,
    "refresh_gate_analysis_mart": REFRESH_GATE_ANALYSIS_MART,
    "high_water_mark": HIGH_WATER_MARK,
    "card_impossible_travel": CARD_IMPOSSIBLE_TRAVEL,
    "site_occupancy_hourly": SITE_OCCUPANCY_HOURLY,
    "department_headcount_as_of": DEPARTMENT_HEADCOUNT_AS_OF,
    "orphan_references": ORPHAN_REFERENCES,
    "enforce_required_columns": ENFORCE_REQUIRED_COLUMNS,
    "list_pending_files": LIST_PENDING_FILES,
    "department_hierarchy_paths": DEPARTMENT_HIERARCHY_PATHS,
})

# ---------------------------------------------------------------- flows and streams

ENCODE_PASSAGE_MESSAGES = f"""
SELECT message_id, '{{"id": ' || to_json(id) || ', "dm_gate_key": ' || dm_gate_key || ', "dm_passcard_key": '
  || dm_passcard_key || ', "dm_status_id": ' || dm_status_id || ', "dm_direction_id": ' || dm_direction_id
  || ', "timestamp": "' || strftime(timestamp, '%Y-%m-%d %H:%M:%S')
  || CASE WHEN microsecond(timestamp) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(timestamp) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
  || ' UTC"}}' AS payload
FROM ({PARSED})
WHERE id IS NOT NULL AND dm_gate_key IS NOT NULL AND dm_passcard_key IS NOT NULL AND dm_status_id IS NOT NULL
  AND dm_direction_id IS NOT NULL AND timestamp IS NOT NULL
"""

INGEST_PASSAGE_STREAM = f"""
SELECT message_id, publish_time, id, dm_gate_key, dm_passcard_key, dm_status_id, dm_direction_id, timestamp
FROM ({CLASSIFIED}) WHERE accepted
"""

STREAM_DEDUP_PASSAGES = f"""
SELECT id, dm_gate_key, dm_passcard_key, dm_status_id, dm_direction_id, timestamp
FROM ({PASSAGES}) WHERE timestamp IS NOT NULL
"""

STREAM_GATE_MINUTE_COUNTS = f"""
SELECT dm_gate_key, date_trunc('minute', timestamp) AS window_start, count(DISTINCT id) AS passages
FROM ({CLASSIFIED}) WHERE accepted AND timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_REJECT_RATE = f"""
SELECT date_trunc('hour', publish_time) AS hour_start, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS rejected,
       (count(*) FILTER (WHERE NOT accepted)) / count(*) AS reject_share
FROM ({CLASSIFIED}) GROUP BY ALL
"""

STREAM_FACT_ENRICHMENT = FACTS

BACKFILL_FACT_DAYS = f"""
SELECT id, dm_gate_id, dm_passcard_id, dm_status_id, dm_direction_id, timestamp, dm_date_id, dm_time_id
FROM ({FACTS}) WHERE dm_date_id BETWEEN 20260310 AND 20260312
"""

LOAD_AUDIT_COUNTS = f"""
SELECT 'ingest' AS stage, coalesce(reason, 'accepted') AS outcome, count(*) AS rows FROM ({CLASSIFIED}) GROUP BY ALL
UNION ALL
SELECT 'fact', CASE WHEN timestamp IS NULL OR dm_status_id IS NULL OR dm_direction_id IS NULL OR dm_gate_id IS NULL
                         OR dm_passcard_id IS NULL THEN 'error' ELSE 'fact' END, count(*)
FROM ({STAGED_FACTS}) GROUP BY ALL
"""

REFRESH_WAREHOUSE = f"""
SELECT 'department' AS stage, 1 AS stage_order, (SELECT count(*) FROM ({DEPARTMENT_VERSIONS})) AS table_rows
UNION ALL SELECT 'person', 2, (SELECT count(*) FROM ({PERSON_VERSIONS}))
UNION ALL SELECT 'passcard', 3, (SELECT count(*) FROM ({PASSCARD_VERSIONS}))
UNION ALL SELECT 'gate', 4, (SELECT count(*) FROM ({GATE_VERSIONS}))
UNION ALL SELECT 'location', 5, (SELECT count(*) FROM ({LOCATION_VERSIONS}))
UNION ALL SELECT 'fact', 6, (SELECT count(*) FROM ({FACTS}))
UNION ALL SELECT 'fact_errors', 7, (SELECT count(*) FROM ({FACT_ERROR_ROWS}))
UNION ALL SELECT 'throughput', 8, (SELECT count(*) FROM ({REFRESH_GATE_THROUGHPUT_MART}))
UNION ALL SELECT 'analysis', 9, (SELECT count(*) FROM ({REFRESH_GATE_ANALYSIS_MART}))
"""

DEPARTMENT_ROLLUP_PASSAGES = f"""
WITH paths AS ({DEPARTMENT_HIERARCHY_PATHS}),
direct AS (SELECT department_key, sum(passages) AS n FROM ({DEPARTMENT_DAILY_PASSAGES}) GROUP BY ALL),
own AS (SELECT p.department_key, p.path, CAST(coalesce(d.n, 0) AS BIGINT) AS direct_passages
        FROM paths p LEFT JOIN direct d ON d.department_key = p.department_key)
SELECT o.department_key, o.direct_passages,
       CAST((SELECT sum(x.direct_passages) FROM own x WHERE list_contains(x.path, o.department_key)) AS BIGINT)
         AS subtree_passages
FROM own o
"""

DAILY_SITE_SUMMARY = f"""
WITH c AS ({CLASSIFIED}), f AS ({FACTS}),
parts AS (
  SELECT CAST(publish_time AS DATE) AS day, 'messages' AS k, count(*) AS n FROM c GROUP BY ALL
  UNION ALL SELECT CAST(publish_time AS DATE), 'accepted', count(*) FROM c WHERE accepted GROUP BY ALL
  UNION ALL SELECT CAST(timestamp AS DATE), 'passages', count(*) FROM ({PASSAGES}) WHERE timestamp IS NOT NULL GROUP BY ALL
  UNION ALL SELECT CAST(timestamp AS DATE), 'facts', count(*) FROM f GROUP BY ALL
  UNION ALL SELECT CAST(timestamp AS DATE), 'errors', count(*) FROM ({FACT_ERROR_ROWS}) WHERE timestamp IS NOT NULL GROUP BY ALL
  UNION ALL SELECT CAST(timestamp AS DATE), 'cards', count(DISTINCT dm_passcard_key) FROM f GROUP BY ALL
  UNION ALL SELECT CAST(timestamp AS DATE), 'persons', count(DISTINCT person_key) FROM ({PERSON_DEPARTMENT_AS_OF})
            WHERE person_key IS NOT NULL GROUP BY ALL)
SELECT day, {", ".join(f"CAST(coalesce(sum(n) FILTER (WHERE k = '{k}'), 0) AS BIGINT) AS {k}"
                       for k in ("messages", "accepted", "passages", "facts", "errors", "cards", "persons"))}
FROM parts GROUP BY day
"""

_DIMS = [("person", "person_key", "dm_person_id", "current_flag", PERSON_VERSIONS),
         ("department", "department_key", "dm_department_id", "current_flag", DEPARTMENT_VERSIONS),
         ("gate", "gate_key", "dm_gate_id", "flag", GATE_VERSIONS),
         ("location", "location_key", "dm_location_id", "flag", LOCATION_VERSIONS),
         ("passcard", "passcard_key", "dm_passcard_id", "current_flag", PASSCARD_VERSIONS)]


def _integrity(dim: str, key: str, sid: str, flag: str) -> str:
    live = "(effective_end_date IS NULL OR effective_end_date > effective_start_date)"
    return f"""
SELECT '{dim}' AS dimension, 'open_versions' AS check_name,
       (SELECT count(*) FROM (SELECT {key} FROM {dim}_v GROUP BY {key}
                              HAVING count(*) FILTER (WHERE effective_end_date IS NULL) <> 1)) AS violations
UNION ALL SELECT '{dim}', 'overlaps', (
  SELECT count(*) FROM (SELECT * FROM {dim}_v WHERE {live}) a JOIN (SELECT * FROM {dim}_v WHERE {live}) b
    ON a.{key} = b.{key} AND a.{sid} < b.{sid}
   AND a.effective_start_date < coalesce(b.effective_end_date, TIMESTAMP '9999-12-31')
   AND b.effective_start_date < coalesce(a.effective_end_date, TIMESTAMP '9999-12-31'))
UNION ALL SELECT '{dim}', 'flag_mismatch',
  (SELECT count(*) FROM {dim}_v WHERE coalesce({flag} = 'Y', false) <> (effective_end_date IS NULL))
UNION ALL SELECT '{dim}', 'empty_range', (SELECT count(*) FROM {dim}_v WHERE effective_end_date <= effective_start_date)
"""


SCD_INTEGRITY_REPORT = ("WITH " + ", ".join(f"{d}_v AS ({v})" for d, _, _, _, v in _DIMS) + " "
                        + " UNION ALL ".join(_integrity(d, k, i, f) for d, k, i, f, _ in _DIMS))

BY_QUERY.update({
    "encode_passage_messages": ENCODE_PASSAGE_MESSAGES,
    "backfill_fact_days": BACKFILL_FACT_DAYS,
    "load_audit_counts": LOAD_AUDIT_COUNTS,
    "refresh_warehouse": REFRESH_WAREHOUSE,
    "department_rollup_passages": DEPARTMENT_ROLLUP_PASSAGES,
    "daily_site_summary": DAILY_SITE_SUMMARY,
    "scd_integrity_report": SCD_INTEGRITY_REPORT,
})

GATE_OCCUPANCY_BY_LOCATION = f"""
SELECT p.dm_building_id, p.zone, date_trunc('hour', f.timestamp) AS hour_start, count(*) AS passages,
       count(DISTINCT f.dm_passcard_key) AS cards
FROM ({FACTS}) f LEFT JOIN (
  SELECT DISTINCT dm_gate_id AS gate, dm_building_id,
         CASE WHEN room_number BETWEEN 101 AND 599
              THEN ['Hall', 'Back Yard', 'Developers Zone', 'Kitchen', 'Meeting Room'][room_number // 100] END AS zone
  FROM ({LOCATION_VERSIONS}) WHERE flag = 'Y') p ON p.gate = CAST(f.dm_gate_key AS VARCHAR)
GROUP BY ALL
"""

ACCESS_POLICY_VIOLATIONS = f"""
WITH levels AS (SELECT *, TRY_CAST(dm_security_id AS BIGINT) AS level FROM ({LOCATION_VERSIONS})),
granted AS (
  SELECT f.id, f.dm_passcard_key, f.dm_gate_key, f.timestamp, f.dm_status_id, c.dm_security_id AS card_level,
         c.dm_person_id, max(l.level) AS required_level
  FROM ({FACTS}) f JOIN ({PASSCARD_VERSIONS}) c USING (dm_passcard_id)
  LEFT JOIN levels l ON l.dm_gate_id = CAST(f.dm_gate_key AS VARCHAR) AND l.level BETWEEN 1 AND 3
    AND l.effective_start_date <= f.timestamp AND (l.effective_end_date IS NULL OR f.timestamp < l.effective_end_date)
  WHERE f.dm_status_id IN (1, 2) GROUP BY ALL)
SELECT * FROM (
  SELECT g.id, g.dm_passcard_key, g.dm_gate_key, g.timestamp, g.card_level, g.required_level,
         coalesce(g.card_level < 1 AND g.required_level IS NOT NULL OR g.card_level > g.required_level, false) AS level_too_low,
         coalesce(g.dm_status_id = 2 AND g.required_level <= 2, false) AS biometric_failed,
         coalesce(p.end_date < CAST(g.timestamp AS DATE), false) AS holder_left
  FROM granted g LEFT JOIN ({PERSON_VERSIONS}) p ON p.person_key = g.dm_person_id AND p.current_flag = 'Y')
WHERE level_too_low OR biometric_failed OR holder_left
"""


def _file_counts(entity: str, table: str, key: str, tracked: list[str], where: str = "TRUE") -> str:
    """Keys that each file adds, changes, repeats and leaves out."""
    return f"""
(WITH held AS (SELECT {key} AS k, file_name, {EPOCH} AS epoch, max({_hash(*tracked)}) AS h
               FROM {table} WHERE {where} AND {key} IS NOT NULL GROUP BY ALL),
met AS (SELECT *, lag(h) OVER (PARTITION BY k ORDER BY epoch, file_name) AS prior FROM held),
files AS (SELECT DISTINCT file_name, {EPOCH} AS epoch FROM {table})
SELECT '{entity}' AS entity, f.file_name, make_timestamp(f.epoch * 1000000) AS file_time,
       count(*) FILTER (m.k IS NOT NULL AND m.prior IS NULL) AS new_keys, count(*) FILTER (m.prior <> m.h) AS changed_keys,
       count(*) FILTER (m.prior = m.h) AS unchanged_keys,
       (SELECT count(DISTINCT e.k) FROM held e WHERE e.epoch < f.epoch) - count(m.prior) AS absent_keys,
       count(*) FILTER (m.k IS NOT NULL AND m.prior IS DISTINCT FROM m.h) AS versions_opened
FROM files f LEFT JOIN met m ON m.file_name = f.file_name GROUP BY f.file_name, f.epoch)
"""


DIMENSION_VERSION_COUNTS = " UNION ALL ".join([
    _file_counts("gate", "gate_snapshots", "id", ["contact_information", "state", "throughput"]),
    _file_counts("department", "department_snapshots", "id", ["building_id", "name", "description", "parent_id"]),
    _file_counts("location", "location_snapshots", "id",
                 ["building_id", "security_id", "gate_id", "room_number", "floor", "description"]),
    _file_counts("person", "person_snapshots", "id",
                 ["department_id", "position_id", "name", "surname", "salary", "phone", "start_date", "end_date"]),
    _file_counts("passcard", "passcard_batches", "TRY_CAST(id AS BIGINT)",
                 ["person_id", "CAST(TRY_CAST(security_id AS BIGINT) AS VARCHAR)",
                  "CAST(TRY_CAST(start_date AS BIGINT) AS VARCHAR)", f"CAST({_EXPIRY} AS VARCHAR)"],
                 where="person_id IN (SELECT id FROM person_snapshots WHERE id IS NOT NULL)"),
])

BY_QUERY.update({
    "gate_occupancy_by_location": GATE_OCCUPANCY_BY_LOCATION,
    "access_policy_violations": ACCESS_POLICY_VIOLATIONS,
    "dimension_version_counts": DIMENSION_VERSION_COUNTS,
})
