"""DuckDB reference SQL for the queries in `quality`."""

from nearlab.protocol import FEATURES
from nearlab.queries import sql_parts as sql

_VERSION_COLUMNS = ", ".join(
    f"CASE WHEN {sql.is_missing(name)} THEN '' ELSE {name} END"
    for name in ("diagnosis", *FEATURES)
)
_NUMERIC_FEATURES = ", ".join(f"{sql.number(name)} AS {name}" for name in FEATURES)

INTAKE = f"""
versions AS (SELECT row_id, id, lab_id, [{_VERSION_COLUMNS}] AS version FROM intake_rows),
cells AS (SELECT row_id, lab_id, unnest({sql.FEATURE_NAMES}) AS feature, unnest([{sql.FEATURE_COLUMNS}]) AS cell FROM intake_rows),
numbers AS (SELECT row_id, id, diagnosis, {_NUMERIC_FEATURES}, lab_id, measured_at FROM intake_rows)"""

_QUALITY_COUNTS = f"""count(*) AS n_rows, count(*) FILTER ({sql.is_missing("cell")}) AS n_missing,
    count(*) FILTER ({sql.number("cell")} IS NULL) AS n_non_numeric,
    arg_min(cell, row_id) FILTER ({sql.number("cell")} IS NULL AND NOT {sql.is_missing("cell")}) AS example"""

_REGISTRY_TYPES = {
    "id": "bigint",
    "diagnosis": "string",
    **dict.fromkeys(FEATURES, "double"),
    "lab_id": "bigint",
    "measured_at": "timestamp_ntz",
}

REGISTRY_PROFILE = " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS data_type,
        count({name}) {f"FILTER (NOT isnan({name}))" if data_type == "double" else ""} AS non_null, count(*) AS n_rows
    FROM specimens"""
    for position, (name, data_type) in enumerate(_REGISTRY_TYPES.items())
)

NULL_AUDIT = f"""
SELECT column_name, n_rows - non_null AS n_missing, {sql.percent("n_missing", "n_rows")} AS pct,
    '(' || pct || '%)' AS pct_text
FROM ({REGISTRY_PROFILE}) WHERE n_missing > 0"""

INTAKE_AUDIT = f"""
WITH {INTAKE},
faults AS (SELECT feature, {_QUALITY_COUNTS} FROM cells GROUP BY feature),
findings(finding, column_name, n) AS (
    SELECT 'duplicate_rows', '*', count(*) - count(DISTINCT (id, version)) FROM versions
    UNION ALL SELECT 'duplicate_ids', 'id', count(*) - count(DISTINCT [id]) FROM versions
    UNION ALL SELECT 'missing', 'id', count(*) - count(id) FROM intake_rows
    UNION ALL SELECT 'missing', 'diagnosis', count(*) FROM intake_rows WHERE {sql.is_missing("diagnosis")}
    UNION ALL SELECT 'missing', feature, n_missing FROM faults
    UNION ALL SELECT 'non_numeric', feature, n_non_numeric FROM faults)
SELECT *, {sql.percent("n", "SELECT count(*) FROM intake_rows")} AS pct
FROM findings WHERE n > 0 OR finding LIKE 'duplicate%'"""

PREVIEW_ROWS = f"""
SELECT (row_number() OVER (ORDER BY row_id) - 1)::INT AS position, row_id, id, diagnosis, {sql.FEATURE_COLUMNS}
FROM intake_rows ORDER BY row_id LIMIT 5"""

LABEL_DOMAIN = f"""
SELECT (row_number() OVER (ORDER BY min(row_id)) - 1)::INT AS position, diagnosis, {sql.LABEL} AS label,
    min(row_id) AS first_row_id, count(*) AS n_rows
FROM (SELECT row_id, CASE WHEN NOT {sql.is_missing("diagnosis")} THEN diagnosis END AS diagnosis FROM intake_rows)
GROUP BY diagnosis"""

DUPLICATE_ROWS = f"""
WITH {INTAKE}
SELECT row_id, id, min(row_id) OVER copies AS first_row_id, row_number() OVER copies - 1 AS copy_no
FROM versions WINDOW copies AS (PARTITION BY id, version ORDER BY row_id) QUALIFY copy_no > 0"""

DUPLICATE_KEYS = f"""
WITH {INTAKE}
SELECT id, count(*) - 1 AS n_repeats, count(DISTINCT version) AS n_versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM versions GROUP BY id HAVING count(*) > 1"""

EXACT_DISTINCT_COUNTS = f"""
WITH {INTAKE}
SELECT lab_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT (id, version)) AS n_records
FROM versions GROUP BY lab_id"""

NON_NUMERIC_AUDIT = f"""
WITH {INTAKE}
SELECT feature, n_rows, n_missing, n_non_numeric, {sql.percent("n_non_numeric", "n_rows")} AS pct, example
FROM (SELECT feature, {_QUALITY_COUNTS} FROM cells GROUP BY feature) WHERE n_non_numeric > 0"""

NON_NUMERIC_BY_LAB = f"""
WITH {INTAKE}
SELECT lab_id, feature, lab_name, n_rows, n_missing, n_non_numeric, example
FROM (SELECT lab_id, feature, {_QUALITY_COUNTS} FROM cells GROUP BY lab_id, feature) LEFT JOIN labs USING (lab_id)
WHERE n_non_numeric > 0"""

COERCE_NUMERIC = f"""
WITH {INTAKE}
SELECT row_id, id, {sql.FEATURE_COLUMNS}, ({len(FEATURES)} - list_count([{sql.FEATURE_COLUMNS}]))::INT AS n_null FROM numbers"""

DENSE_ROW_INDEX = """
SELECT row_id, row_number() OVER (ORDER BY measured_at NULLS LAST, row_id) - 1 AS row_index FROM intake_rows"""

REGISTRY_UPSERT = f"""
WITH {INTAKE},
latest AS (
    FROM numbers
    WHERE id IS NOT NULL AND measured_at IS NOT NULL AND diagnosis IN ('M', 'B') AND {sql.is_complete(f"[{sql.FEATURE_COLUMNS}]")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY measured_at DESC, row_id DESC) = 1),
changed AS (
    SELECT n.id, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action, n.row_id AS source_row_id,
        n.* EXCLUDE (id, row_id)
    FROM latest n LEFT JOIN specimens s ON n.id = s.id WHERE s.measured_at IS NULL OR s.measured_at < n.measured_at)
FROM changed
UNION ALL
SELECT id, 'kept', NULL, diagnosis, {sql.FEATURE_COLUMNS}, lab_id, measured_at FROM specimens ANTI JOIN changed USING (id)"""
