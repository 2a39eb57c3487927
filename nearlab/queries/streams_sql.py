"""DuckDB reference SQL for the queries in `streams`."""

from nearlab.queries import sql_parts as sql
from nearlab.queries.cleaning_sql import REGISTRY_FENCES
from nearlab.queries.files_sql import PARSED_FILES
from nearlab.queries.logs_sql import SCORED_LOG
from nearlab.queries.neighbours_sql import MAJORITY_PREDICTIONS
from nearlab.queries.quality_sql import INTAKE

STREAM_CSV_INGEST = f"""
WITH {PARSED_FILES}
SELECT upload_id, (SELECT count(*) FROM typed t WHERE t.upload_id = u.upload_id) AS n_records,
    (SELECT count(*) FROM records t WHERE t.upload_id = u.upload_id AND NOT sound) AS n_quarantined,
    (SELECT count(*) FROM usable t WHERE t.upload_id = u.upload_id) AS n_usable
FROM csv_uploads u"""

STREAM_DAILY_AUDIT = f"""
SELECT measured_at::DATE AS measured_day, lab_id, count(*) AS n_rows,
    count(*) FILTER (diagnosis = 'M') AS n_m, count(*) FILTER (diagnosis = 'B') AS n_b,
    count(*) FILTER (len(list_filter([id::TEXT, diagnosis, {sql.FEATURE_COLUMNS}], lambda c: {sql.is_missing("c")})) > 0)
        AS n_missing,
    count(*) FILTER (len(list_filter([{sql.FEATURE_COLUMNS}], lambda c: {sql.number("c")} IS NULL)) > 0) AS n_non_numeric
FROM intake_rows GROUP BY ALL"""

STREAM_DUPLICATE_KEYS = """
SELECT id, count(*) - 1 AS n_repeats, min(row_id) AS first_row_id, max(received_at) AS last_received_at,
    count(DISTINCT diagnosis) FILTER (diagnosis IN ('M', 'B')) = 2 AS conflict
FROM intake_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

STREAM_SCALER_BOUNDS = f"""
WITH {INTAKE}
SELECT feature, count(*) AS n_values, min(x) AS min_value, max(x) AS max_value
FROM (SELECT feature, {sql.number("cell")} AS x FROM cells) WHERE isfinite(x) GROUP BY feature"""

STREAM_FENCE_SCREEN = f"""
WITH {REGISTRY_FENCES}
SELECT DISTINCT request_id, feature, {sql.outlier_reason("x")} AS reason
FROM (SELECT request_id, unnest({sql.FEATURE_NAMES}) AS feature, unnest(features) AS x
    FROM scan_requests WHERE len(features) = len({sql.FEATURE_NAMES}))
LEFT JOIN fences USING (feature) WHERE reason IS NOT NULL"""

STREAM_KNN_SCORING = f"""
WITH {MAJORITY_PREDICTIONS}
SELECT DISTINCT request_id, CASE WHEN prediction IS NULL THEN 'rejected' ELSE 'scored' END AS status, prediction
FROM scan_requests LEFT JOIN calls ON calls.id = request_id"""

STREAM_ATTACH_LABELS = f"""
SELECT DISTINCT request_id, report_id, id, {sql.LABEL} AS label,
    (epoch_us(reported_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM scan_requests JOIN pathology_reports USING (id)
WHERE label IS NOT NULL AND reported_at BETWEEN requested_at AND requested_at + INTERVAL 14 DAYS"""

STREAM_LABEL_UPSERT = f"""
WITH {sql.LATEST_LABELS}
FROM latest_labels UNION ALL SELECT id, {sql.LABEL}, NULL, NULL FROM specimens ANTI JOIN latest_labels USING (id)"""

STREAM_LEADERBOARD = f"""
WITH {SCORED_LOG}
SELECT study_id, phase, n_configs, n_scored, k, weight, p, mean_f1
FROM (SELECT study_id, phase, count(DISTINCT (k, weight, p))::INT AS n_configs, count(*) AS n_scored
    FROM scored GROUP BY ALL)
JOIN board USING (study_id, phase) WHERE rank = 1"""
