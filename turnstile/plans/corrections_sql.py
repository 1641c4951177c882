"""Reference SQL for DuckDB, stating what the upkeep jobs return."""

from __future__ import annotations

from turnstile.plans import reference_sql as ref

_LATE = "CAST(make_timestamp(" + ref.EPOCH + " * 1000000) AS DATE) = DATE '2026-03-16'"
_ON_TIME_GATES = ref.GATE_VERSIONS.replace("FROM gate_snapshots WHERE TRUE", f"FROM gate_snapshots WHERE NOT ({_LATE})")


def _valid(version: str) -> str:
    return (f"{version}.effective_start_date <= p.timestamp AND "
            f"({version}.effective_end_date IS NULL OR p.timestamp < {version}.effective_end_date)")


APPLY_LATE_GATE_SNAPSHOT = f"""
SELECT p.id, p.dm_gate_key, p.timestamp, o.dm_gate_id AS old_dm_gate_id, n.dm_gate_id AS new_dm_gate_id
FROM ({ref.PASSAGES}) p
LEFT JOIN ({_ON_TIME_GATES}) o ON o.gate_key = CAST(p.dm_gate_key AS VARCHAR) AND {_valid('o')}
LEFT JOIN ({ref.GATE_VERSIONS}) n ON n.gate_key = CAST(p.dm_gate_key AS VARCHAR) AND {_valid('n')}
WHERE o.dm_gate_id IS DISTINCT FROM n.dm_gate_id
"""

ERASE_DEPARTED_PERSONS = f"""
WITH v AS ({ref.PERSON_VERSIONS}),
gone AS (SELECT person_key FROM v WHERE current_flag = 'Y' AND end_date <= DATE '2026-03-31')
SELECT * EXCLUDE (start_date_id, end_date_id, hash_key)
  REPLACE (CASE WHEN erased THEN NULL ELSE name END AS name, CASE WHEN erased THEN NULL ELSE surname END AS surname,
           CASE WHEN erased THEN NULL ELSE phone END AS phone, CASE WHEN erased THEN NULL ELSE salary END AS salary)
FROM (SELECT *, person_key IN (SELECT person_key FROM gone) AS erased FROM v)
"""


def _number(name: str) -> str:
    text = f"json_extract_string(payload, '$.{name}')"
    raw = f"CAST(json_extract(payload, '$.{name}') AS VARCHAR)"
    return (f"CASE WHEN is_object AND regexp_full_match({raw}, '-?[0-9]+(\\.0+)?|\"-?[0-9]+\"') "
            f"AND TRY_CAST(regexp_extract({text}, '-?[0-9]+') AS HUGEINT) {ref.INT32} "
            f"THEN CAST(regexp_extract({text}, '-?[0-9]+') AS BIGINT) END AS {name}")


_NUMBERS = ("dm_gate_key", "dm_passcard_key", "dm_status_id", "dm_direction_id")


def _opened_early(versions: str, key: str) -> str:
    return (f"SELECT * REPLACE (CASE WHEN effective_start_date = min(effective_start_date) OVER (PARTITION BY {key}) "
            f"THEN TIMESTAMP '0001-01-01' ELSE effective_start_date END AS effective_start_date) FROM ({versions})")


RETRY_FAILED_PASSAGES = f"""
WITH facts AS ({ref.FACTS}),
p AS (
  SELECT * FROM (SELECT * EXCLUDE ({', '.join(_NUMBERS)}), {', '.join(map(_number, _NUMBERS))} FROM ({ref.PARSED}))
  WHERE id <> '' AND dm_gate_key <> 0 AND dm_passcard_key <> 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time, message_id) = 1)
SELECT p.id, p.dm_gate_key, g.dm_gate_id, p.dm_passcard_key, c.dm_passcard_id, p.dm_status_id, p.dm_direction_id,
       p.timestamp, CAST(strftime(p.timestamp, '%Y%m%d') AS BIGINT) AS dm_date_id, strftime(p.timestamp, '%H%M%S') AS dm_time_id,
       CASE WHEN p.id IN (SELECT id FROM ({ref.PASSAGES})) THEN 'error_table' ELSE 'dead_letter' END AS source
FROM p
JOIN ({_opened_early(ref.GATE_VERSIONS, 'gate_key')}) g ON g.gate_key = CAST(p.dm_gate_key AS VARCHAR) AND {_valid('g')}
JOIN ({_opened_early(ref.PASSCARD_VERSIONS, 'passcard_key')}) c ON c.passcard_key = p.dm_passcard_key AND {_valid('c')}
WHERE p.dm_status_id IS NOT NULL AND p.dm_direction_id IS NOT NULL AND p.id NOT IN (SELECT id FROM facts)
"""


def _set_aside(entity: str, table: str, cells: str, tracked: list[str], key: str = "id", owner: str = "FALSE") -> str:
    cells = ", ".join(f"CAST({c} AS VARCHAR)" for c in cells.split())
    return f"""
SELECT '{entity}' AS entity, file_name, coalesce(reason, 'overruled') AS reason, cells FROM (
  SELECT *, max(CASE WHEN reason IS NULL THEN hash END) OVER (PARTITION BY file_name, key, reason IS NULL) AS wins FROM (
    SELECT file_name, [{cells}] AS cells, {key} AS key, {ref._hash(*tracked)} AS hash,
      CASE WHEN split_part(file_name, '/', 1) NOT IN ('persons', 'departments', 'gates', 'locations', 'passcards')
             THEN 'unknown_folder'
           WHEN id IS NULL THEN 'missing_key' WHEN {owner} THEN 'unknown_owner' END AS reason
    FROM {table}))
WHERE reason IS NOT NULL OR hash <> wins
"""


_PERSON = "department_id position_id name surname salary phone start_date end_date"
_CARD = ["person_id", "TRY_CAST(security_id AS BIGINT)", "TRY_CAST(start_date AS BIGINT)", ref._EXPIRY]
QUARANTINE_SNAPSHOT_LINES = " UNION ALL ".join([
    _set_aside("person", "person_snapshots", f"id {_PERSON}", _PERSON.split()),
    _set_aside("department", "department_snapshots", "id building_id name description parent_id",
               ["building_id", "name", "description", "parent_id"]),
    _set_aside("gate", "gate_snapshots", "id contact_information state throughput",
               ["contact_information", "state", "throughput"]),
    _set_aside("location", "location_snapshots", "id building_id security_id gate_id room_number floor description",
               ["building_id", "security_id", "gate_id", "room_number", "floor", "description"]),
    _set_aside("passcard", "passcard_batches", "id person_id security_id start_date expires_at", _CARD,
               "TRY_CAST(id AS BIGINT)", "person_id IS NULL OR person_id NOT IN (SELECT id FROM person_snapshots WHERE id IS NOT NULL)"),
])
