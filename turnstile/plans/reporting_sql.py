"""Reporting jobs restated in DuckDB SQL over the same tables, for the tests."""

from turnstile.plans.reference_sql import (DEPARTMENT_VERSIONS, EPOCH, FACTS, GATE_VERSIONS, LOCATION_VERSIONS,
                                           PASSCARD_VERSIONS, PERSON_VERSIONS)

_VALID = "{0}.effective_start_date <= f.timestamp AND ({0}.effective_end_date IS NULL OR f.timestamp < {0}.effective_end_date)"

BUILD_REPORTING_TABLE = f"""
WITH f AS MATERIALIZED ({FACTS}),
places AS (
  SELECT f.id, list_sort(list(l.location_key)) AS location_keys,
         list_sort(list(DISTINCT l.dm_building_id) FILTER (WHERE l.dm_building_id IS NOT NULL)) AS building_ids
  FROM f JOIN ({LOCATION_VERSIONS}) l ON l.dm_gate_id = CAST(f.dm_gate_key AS VARCHAR) AND {_VALID.format("l")}
  GROUP BY f.id)
SELECT f.id, f.timestamp, f.dm_date_id, dayname(f.timestamp) AS day_name,
  CASE f.dm_status_id WHEN 1 THEN 200 WHEN 2 THEN 203 WHEN 3 THEN 401 WHEN 4 THEN 402 WHEN 5 THEN 404 END AS status_code,
  CASE f.dm_direction_id WHEN 1 THEN 'in' WHEN 2 THEN 'out' END AS direction, f.dm_gate_key, g.state AS gate_state,
  coalesce(places.location_keys, []) AS location_keys, coalesce(places.building_ids, []) AS building_ids,
  f.dm_passcard_key, c.dm_security_id, c.dm_person_id AS person_key,
  CASE p.dm_position_id WHEN '1' THEN 'Developer' WHEN '2' THEN 'QA' WHEN '3' THEN 'Architect'
       WHEN '4' THEN 'Project Manager' WHEN '5' THEN 'Englist Teacher' WHEN '6' THEN 'Salesforce' WHEN '7' THEN 'DevOps'
       WHEN '8' THEN 'AQA' END AS position_name,
  p.current_dm_department_id AS department_key, d.name AS department_name
FROM f JOIN ({GATE_VERSIONS}) g USING (dm_gate_id) JOIN ({PASSCARD_VERSIONS}) c USING (dm_passcard_id)
LEFT JOIN places ON places.id = f.id
LEFT JOIN ({PERSON_VERSIONS}) p ON p.person_key = c.dm_person_id AND {_VALID.format("p")}
LEFT JOIN ({DEPARTMENT_VERSIONS}) d ON d.department_key = p.current_dm_department_id AND {_VALID.format("d")}
"""

REVIEW_CARD_ACCESS = f"""
WITH needs AS (
  SELECT f.id, f.dm_passcard_key, f.timestamp, max(TRY_CAST(l.dm_security_id AS BIGINT)) AS required
  FROM ({FACTS}) f LEFT JOIN ({LOCATION_VERSIONS}) l ON l.dm_gate_id = CAST(f.dm_gate_key AS VARCHAR)
    AND TRY_CAST(l.dm_security_id AS BIGINT) BETWEEN 1 AND 3 AND {_VALID.format("l")}
  WHERE f.dm_status_id IN (1, 2) GROUP BY ALL),
used AS (SELECT dm_passcard_key, max(timestamp) AS last_used, min(required) AS needed_level FROM needs GROUP BY ALL)
SELECT c.passcard_key, c.dm_person_id, c.dm_security_id, u.last_used, u.needed_level,
  CASE WHEN c.expires_at < 20260331 OR p.end_date < DATE '2026-03-31' THEN 'revoke' WHEN u.last_used IS NULL THEN 'suspend'
       WHEN c.dm_security_id < u.needed_level THEN 'lower' ELSE 'keep' END AS action
FROM ({PASSCARD_VERSIONS}) c LEFT JOIN used u ON u.dm_passcard_key = c.passcard_key
LEFT JOIN ({PERSON_VERSIONS}) p ON p.person_key = c.dm_person_id AND p.current_flag = 'Y'
WHERE c.current_flag = 'Y'
"""


def _profile(entity: str, table: str, column: str) -> str:
    return f"""
SELECT '{entity}' AS entity, t.file_name, '{column}' AS column_name, count(*) AS lines, count(*) - count(t.{column}) AS empty_cells,
  count(DISTINCT t.{column}) AS distinct_values, count(DISTINCT t.{column}) FILTER (WHERE t.epoch = e.epoch) AS unseen_values,
  CAST(min(length(t.{column})) AS INTEGER) AS min_length, CAST(max(length(t.{column})) AS INTEGER) AS max_length,
  min(top.value) AS top_value, coalesce(min(top.n), 0) AS top_lines
FROM (SELECT *, {EPOCH} AS epoch FROM {table}) t
LEFT JOIN (SELECT {column} AS value, min({EPOCH}) AS epoch FROM {table} GROUP BY ALL) e ON e.value = t.{column}
LEFT JOIN (SELECT file_name, {column} AS value, count(*) AS n FROM {table} WHERE {column} IS NOT NULL
           GROUP BY file_name, {column}
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, {column}) = 1) top ON top.file_name = t.file_name
GROUP BY t.file_name
"""


PROFILE_SNAPSHOT_FILES = " UNION ALL ".join(f"({_profile(entity, table, column)})" for entity, table, columns in [
    ("person", "person_snapshots", "id department_id position_id name surname salary phone start_date end_date"),
    ("department", "department_snapshots", "id building_id name description parent_id"),
    ("gate", "gate_snapshots", "id contact_information state throughput"),
    ("location", "location_snapshots", "id building_id security_id gate_id room_number floor description"),
    ("passcard", "passcard_batches", "id person_id security_id start_date expires_at"),
] for column in columns.split())
