"""DuckDB reference SQL for the queries in `neighbours`."""

from nearlab.queries import sql_parts as sql


def _train_and_query_ctes(group_expr: str = "0", training_rows: str = "usable") -> str:
    return f"""{sql.SPECIMENS}, {sql.REQUESTS},
sides AS (
    SELECT {group_expr} AS g, 0 AS s, 'train' AS role, id, label, v FROM {training_rows}
    UNION ALL SELECT {group_expr}, 0, 'query', request_id, NULL, v FROM requests)"""


_EUCLIDEAN_NEIGHBOURS = sql.nearest(
    "near", "sides", "(SELECT 2 AS p)", own_bounds=False
)

MAJORITY_PREDICTIONS = f"{_train_and_query_ctes()}, {sql.predictions('calls', 'sides', sql.config(22, 'uniform', 2), own_bounds=False)}"

MINKOWSKI_DISTANCE = f"""
WITH {_train_and_query_ctes(training_rows=f"registry WHERE {sql.is_complete('v')}")},
{sql.scaled_splits("scaled", "sides", own_bounds=False)}
SELECT request_id, r.id, {sql.distance("q.v", "t.v", "1")} AS manhattan, {sql.distance("q.v", "t.v", "2")} AS euclidean
FROM requests r
JOIN scaled q ON q.role = 'query' AND q.id = request_id
JOIN scaled t ON t.role = 'train' AND t.id = r.id"""

KNN_JOIN = f"""
WITH {_train_and_query_ctes()}, {_EUCLIDEAN_NEIGHBOURS}
SELECT id AS request_id, rank, neighbour_id, vote AS label, distance FROM near"""

KNN_JOIN_BY_LAB = f"""
WITH {_train_and_query_ctes("lab_id")}, {_EUCLIDEAN_NEIGHBOURS}
SELECT id AS request_id, rank, g AS lab_id, neighbour_id, vote AS label, distance FROM near WHERE rank <= 5"""

KNN_SELF_JOIN = f"""
WITH {sql.SPECIMENS}, {sql.scaled_splits("scaled", "(SELECT 0 AS s, 'train' AS role, * FROM usable)", own_bounds=True)}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)::INT AS rank,
    neighbour_id, distance, same_label
FROM (SELECT a.id, b.id AS neighbour_id, {sql.distance("a.v", "b.v", "1")} AS distance, a.label = b.label AS same_label
    FROM scaled a JOIN scaled b ON a.id <> b.id)
QUALIFY rank <= 30"""

KNN_PREDICT_UNIFORM = f"""
WITH {MAJORITY_PREDICTIONS} SELECT id AS request_id, for_0::INT AS votes_0, for_1::INT AS votes_1, prediction FROM calls"""

KNN_PREDICT_DISTANCE = f"""
WITH {_train_and_query_ctes()}, {sql.predictions("calls", "sides", sql.config(22, "distance", 1), own_bounds=False)}
SELECT id AS request_id, for_1 / (for_0 + for_1) AS share_1, prediction FROM calls"""

EXACT_MANHATTAN_MAJORITY = f"""
WITH {_train_and_query_ctes()}, {sql.predictions("calls", "sides", sql.config(22, "uniform", 1), own_bounds=False)}
SELECT id AS request_id, prediction FROM calls"""

SERVED_QUALITY_BY_LAB = f"""
WITH {MAJORITY_PREDICTIONS}, {sql.LATEST_LABELS},
served AS (
    SELECT r.lab_id, l.label, prediction
    FROM calls JOIN requests r ON calls.id = request_id LEFT JOIN latest_labels l ON r.id = l.id)
SELECT lab_id, lab_name, n_predicted, n_unlabelled, tn, fp, fn, tp, {sql.ACCURACY} AS accuracy, {sql.F1} AS f1
FROM (SELECT lab_id, count(*) AS n_predicted, count(*) - count(label) AS n_unlabelled, {sql.CONFUSION_COUNTS}
    FROM served GROUP BY lab_id)
LEFT JOIN labs USING (lab_id)"""
