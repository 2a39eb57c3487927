"""DuckDB reference SQL for the queries in `statistics`."""

from nearlab.queries import sql_parts as sql
from nearlab.queries.quality_sql import INTAKE

_READINGS = f"{sql.SPECIMENS}, {sql.unpivot_features('readings', 'registry')}"
_PRUNING = f"{sql.SPECIMENS}, {sql.correlation_pruning('registry')}"

CLASS_DISTRIBUTION = f"""
SELECT *, printf('%.2f%%', pct) AS pct_text
FROM (SELECT diagnosis, count(*) AS n_rows, {sql.percent("count(*)", "SELECT count(*) FROM specimens")} AS pct
    FROM specimens WHERE diagnosis IS NOT NULL GROUP BY diagnosis)"""

FEATURE_HISTOGRAM = f"WITH {_READINGS}, {sql.histograms('bars', 'readings')} FROM bars"

FEATURE_DENSITY = f"WITH {_READINGS}, {sql.densities('curves', 'readings')} FROM curves"

EXACT_INTAKE_DENSITY = f"""
WITH {INTAKE}, readings AS (SELECT feature, {sql.number("cell")} AS x FROM cells), {sql.densities("curves", "readings")}
FROM curves"""

CORRELATION_MATRIX = f"WITH {_PRUNING} FROM first_order"

SECOND_ORDER_CORRELATION = f"""
WITH {_PRUNING} SELECT feature_a, feature_b, n_rows::INT AS n_features, r AS s FROM second_order"""

CORRELATED_PAIRS = f"""
WITH {_PRUNING}
SELECT feature_a, feature_b, r FROM first_order
WHERE feature_a < feature_b AND round(abs(r), 12) > 0.8 AND round(abs(r), 12) < 1"""

FEATURE_KEEP_MASK = f"WITH {_PRUNING} FROM keep_mask"

DROP_CORRELATED = f"""
WITH {_PRUNING}
SELECT id, diagnosis, kept_names, list_transform(list_select(v, places), lambda x: nullif(x, 'NaN')) AS kept_features
FROM registry, kept"""

READING_DRIFT_REPORT = f"""
WITH {sql.SPECIMENS}, {sql.REQUESTS}, {sql.unpivot_features("training", "usable")},
readings AS MATERIALIZED (SELECT lab_id, unnest({sql.FEATURE_NAMES}) AS feature, unnest(v) AS x FROM requests),
pooled AS (
    SELECT lab_id, feature, x, 1 AS is_new FROM readings
    UNION ALL SELECT lab_id, feature, x, 0 FROM training, (SELECT DISTINCT lab_id FROM readings)),
steps AS (
    SELECT *, sum(is_new) OVER up_to / sum(is_new) OVER whole AS new_share,
        sum(1 - is_new) OVER up_to / nullif(sum(1 - is_new) OVER whole, 0) AS old_share
    FROM pooled WINDOW whole AS (PARTITION BY lab_id, feature), up_to AS (PARTITION BY lab_id, feature ORDER BY x))
SELECT lab_id, feature, sum(is_new)::BIGINT AS n_readings, sum(1 - is_new)::BIGINT AS n_train,
    count(*) FILTER (x < low OR x > high) AS n_outside, max(abs(new_share - old_share)) AS max_gap,
    max_gap > 1.95 * sqrt(1 / n_readings + 1 / n_train) AS drifted
FROM steps JOIN (SELECT feature, min(x) AS low, max(x) AS high FROM training GROUP BY feature) USING (feature)
GROUP BY lab_id, feature"""
