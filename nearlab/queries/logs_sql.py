"""DuckDB SQL equivalents of the queries in `logs`."""

from nearlab.queries import sql_parts as sql

SCORED_LOG = f"""
logged AS (SELECT DISTINCT * FROM tuning_log),
scored AS (FROM logged WHERE label IN (0, 1) AND prediction IN (0, 1)),
tested AS (SELECT study_id, k, weight, p, {sql.CONFUSION_COUNTS} FROM scored WHERE phase = 'holdout' GROUP BY ALL),
scores AS (
    SELECT study_id, phase, k, weight, p, split_no, tn + fp + fn + tp AS n_scored, {sql.F1} AS f1
    FROM (SELECT study_id, phase, k, weight, p, split_no, {sql.CONFUSION_COUNTS}
        FROM scored WHERE phase IN ('kfold', 'bootstrap') GROUP BY ALL)),
board AS (
    SELECT *, row_number() OVER (PARTITION BY study_id, phase ORDER BY {sql.LEADERBOARD_ORDER})::INT AS rank
    FROM (SELECT study_id, phase, k, weight, p, count(*)::INT AS n_splits, avg(f1) AS mean_f1
        FROM scores GROUP BY ALL))"""

CONFUSION_MATRIX = f"""
WITH {SCORED_LOG}
SELECT study_id, k, weight, p, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
    unnest([tn, fp, fn, tp]) AS n_rows
FROM tested"""

ACCURACY = f"WITH {SCORED_LOG} SELECT study_id, k, weight, p, {sql.ACCURACY} AS accuracy FROM tested"

F1_SCORE = (
    f"WITH {SCORED_LOG} SELECT study_id, k, weight, p, {sql.F1} AS f1 FROM tested"
)

ACCURACY_AND_F1 = f"""
WITH {SCORED_LOG}
SELECT study_id, phase, k, weight, p, tn + fp + fn + tp AS n_scored, n - n_scored AS n_skipped,
    {sql.ACCURACY} AS accuracy, {sql.F1} AS f1
FROM (SELECT study_id, phase, k, weight, p, count(*) AS n, {sql.CONFUSION_COUNTS} FROM logged GROUP BY ALL)"""

SCORE_LOG = f"WITH {SCORED_LOG} FROM scores"

LEADERBOARD = f"WITH {SCORED_LOG} FROM board"

TOP_CONFIGS = f"""
WITH {SCORED_LOG}
SELECT study_id, phase, rank, k, weight, p, mean_f1, holdout_f1
FROM board LEFT JOIN (SELECT *, {sql.F1} AS holdout_f1 FROM tested) USING (study_id, k, weight, p) WHERE rank <= 5"""

COMPARE_METHODS = f"""
WITH {SCORED_LOG},
results AS (
    SELECT study_id, CASE phase WHEN 'kfold' THEN 'KFolds' ELSE 'Bootstrap' END AS method, {sql.PERCENT_SCORES}
    FROM board JOIN tested USING (study_id, k, weight, p) WHERE rank = 1
    QUALIFY count(*) OVER (PARTITION BY study_id) = 2)
FROM results
UNION ALL
SELECT study_id, 'ABS(Difference)', round(max(accuracy_pct) - min(accuracy_pct), 4), round(max(f1_pct) - min(f1_pct), 4)
FROM results GROUP BY study_id"""

PARAM_GRID_GAPS = f"""
WITH {SCORED_LOG}
SELECT study_id, phase, k, weight, p, split_no::INT AS split_no
FROM (SELECT DISTINCT study_id, phase FROM logged WHERE phase IN ('kfold', 'bootstrap')),
    {sql.GRID}, range(1, 6) t(split_no)
EXCEPT SELECT study_id, phase, k, weight, p, split_no FROM scores"""
