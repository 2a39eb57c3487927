"""DuckDB SQL equivalents of the queries in `tuning`."""

from nearlab.protocol import SEED
from nearlab.queries import sql_parts as sql
from nearlab.queries.quality_sql import REGISTRY_UPSERT

_LEADERBOARD = "SELECT k, weight, p, mean_f1, rank FROM board"
_BEST_CONFIG = "(FROM board WHERE rank = 1)"
_BEST_CONFIG_TEST_SCORES = f"""
SELECT k, weight, p, mean_f1, tested.* EXCLUDE (k, weight, p) FROM {_BEST_CONFIG} JOIN tested USING (k, weight, p)"""
_CLEANED = f"{sql.SPECIMENS}, {sql.cleaned_split('usable')}"

HOLDOUT_EVALUATE = f"""
WITH {sql.SPECIMENS}, {sql.holdout_split("split", "usable")},
{sql.holdout("tested", "split", sql.config(22, "uniform", 2))}
SELECT * EXCLUDE (k, weight, p) FROM tested"""

CV_GRID_SEARCH = f"WITH {sql.SPECIMENS}, {sql.search('board', 'usable')} {_LEADERBOARD}"

BOOTSTRAP_GRID_SEARCH = f"WITH {sql.SPECIMENS}, {sql.search('board', 'usable', bootstrap=True)} {_LEADERBOARD}"

COMPARE_SCALINGS = f"""
WITH {sql.SPECIMENS}, {sql.search("own", "usable")}, {sql.search("shared", "usable", own_bounds=False)}
SELECT k, weight, p, own.mean_f1 AS mean_f1_per_split, own.rank AS rank_per_split,
    shared.mean_f1 AS mean_f1_train, shared.rank AS rank_train
FROM own JOIN shared USING (k, weight, p)"""

CV_SEARCH_BY_LAB = f"""
WITH {sql.SPECIMENS}, by_lab AS (SELECT lab_id AS g, id, label, v FROM usable WHERE lab_id IS NOT NULL),
{sql.search("board", "by_lab")}
SELECT g AS lab_id, n_rows, k, weight, p, mean_f1
FROM {_BEST_CONFIG} JOIN (SELECT g, count(*) AS n_rows FROM by_lab GROUP BY g) USING (g)"""

CV_SEARCH_RESUME = f"""
WITH {sql.SPECIMENS}, {sql.search("board", "usable", own_bounds=False)}
SELECT k, weight, p, s AS fold, n_scored, f1 FROM board_scores"""

CV_TUNE_AND_TEST = f"""
WITH {_CLEANED}, {sql.search("board", "training")}, {sql.holdout("tested", "split", _BEST_CONFIG)}
{_BEST_CONFIG_TEST_SCORES}"""

BOOTSTRAP_TUNE_AND_TEST = f"""
WITH {_CLEANED}, {sql.search("board", "training", bootstrap=True)}, {sql.holdout("tested", "split", _BEST_CONFIG)}
{_BEST_CONFIG_TEST_SCORES}"""

COMPARE_FEATURE_SETS = f"""
WITH {_CLEANED}, {sql.correlation_pruning("survivors")},
narrow AS (SELECT g, id, label, list_select(v, places) AS v FROM training, kept),
{sql.search("full_board", "training")}, {sql.search("pruned_board", "narrow")}
SELECT 'all' AS feature_set, rank, len({sql.FEATURE_NAMES})::INT AS n_features, k, weight, p, mean_f1
FROM full_board WHERE rank <= 5
UNION ALL SELECT 'pruned', rank, len(places)::INT, k, weight, p, mean_f1 FROM pruned_board, kept WHERE rank <= 5"""

SPLIT_FIRST_STUDY = f"""
WITH {sql.SPECIMENS}, {sql.holdout_split("dealt", "usable")},
{sql.outlier_steps("survivors", "(FROM dealt WHERE role = 'train')")},
split AS (FROM survivors UNION ALL FROM dealt WHERE role = 'test'),
{sql.search("board", "survivors", own_bounds=False)}, {sql.holdout("tested", "split", _BEST_CONFIG, own_bounds=False)}
{_BEST_CONFIG_TEST_SCORES}"""

FIT_SAVE_AND_SCORE = f"""
WITH {sql.SPECIMENS}, {sql.REQUESTS}, {sql.outlier_steps("survivors", "usable")}, {sql.search("board", "survivors")},
sides AS (
    SELECT g, 0 AS s, 'train' AS role, id, label, v FROM survivors
    UNION ALL SELECT 0, 0, 'query', request_id, NULL, v FROM requests),
{sql.predictions("calls", "sides", _BEST_CONFIG, own_bounds=False)}
SELECT id AS request_id, prediction, k, weight, p FROM calls"""

FEATURE_IMPORTANCE = f"""
WITH {_CLEANED}, {sql.search("board", "training")},
circle AS (
    SELECT *, coalesce(lead(v) OVER shuffled, first(v) OVER shuffled) AS next FROM split WHERE role = 'test'
    WINDOW shuffled AS (ORDER BY md5('{SEED}:shuffle:' || id))),
variants AS MATERIALIZED (
    SELECT g, s, role, id, label, list_transform(v, lambda x, i: CASE WHEN i = s THEN next[i] ELSE x END) AS v
    FROM (FROM circle UNION ALL SELECT *, v FROM split WHERE role = 'train'), range(len({sql.FEATURE_NAMES}) + 1) t(s)),
{sql.predictions("calls", "variants", _BEST_CONFIG, own_bounds=True)},
scored AS (
    SELECT s, n_changed, {sql.PERCENT_SCORES}
    FROM (SELECT s, count(*) FILTER (prediction <> plain) AS n_changed, {sql.CONFUSION_COUNTS}
        FROM calls JOIN (SELECT id, prediction AS plain FROM calls WHERE s = 0) USING (id) GROUP BY s)),
drops AS (
    SELECT {sql.FEATURE_NAMES}[s] AS feature, n_changed, accuracy_pct, f1_pct,
        round((SELECT f1_pct FROM scored WHERE s = 0) - f1_pct, 4) AS f1_drop
    FROM scored WHERE s > 0)
SELECT *, row_number() OVER (ORDER BY f1_drop DESC, feature)::INT AS rank FROM drops"""

DECISION_THRESHOLD_STUDY = f"""
WITH {_CLEANED}, {sql.search("board", "training")}, {sql.holdout("tested", "split", _BEST_CONFIG)},
scored AS MATERIALIZED (
    SELECT role, label, floor(for_1 / (for_0 + for_1) * 1e9 + 0.5)::BIGINT AS billionths
    FROM (SELECT 'validation' AS role, * FROM board_calls SEMI JOIN {_BEST_CONFIG} USING (k, weight, p)
        UNION ALL SELECT 'test', * FROM tested_calls)),
areas AS (
    SELECT role, avg((sign(positive.billionths - negative.billionths) + 1) / 2) AS auc
    FROM scored positive JOIN scored negative USING (role) WHERE positive.label > negative.label GROUP BY role),
curves AS MATERIALIZED (
    SELECT *, tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity, {sql.F1} AS f1
    FROM (SELECT role, pct::INT AS threshold_pct, {sql.CONFUSION_COUNTS}
        FROM (SELECT *, (billionths > pct * 10000000)::INT AS prediction FROM scored, range(101) t(pct)) GROUP BY ALL))
SELECT curves.*, auc, threshold_pct = (
    SELECT threshold_pct FROM curves WHERE role = 'validation'
    ORDER BY f1 DESC, abs(threshold_pct - 50), threshold_pct LIMIT 1) AS chosen
FROM curves LEFT JOIN areas USING (role)"""


def _model_evaluation_ctes(name: str, training: str) -> str:
    best_config = f"(FROM {name}_board WHERE rank = 1)"
    return f"""{sql.outlier_steps(f"{name}_rows", f"(SELECT g, id, label, v, 'train' AS role FROM {training})")},
{name}_split AS (FROM {name}_rows UNION ALL FROM unseen),
{sql.search(f"{name}_board", f"{name}_rows", own_bounds=False)},
{sql.holdout(f"{name}_tested", f"{name}_split", best_config, own_bounds=False)},
{name}_model AS (
    SELECT '{name}' AS model, k, weight, p, mean_f1, t.* EXCLUDE (k, weight, p)
    FROM {best_config} JOIN {name}_tested t USING (k, weight, p))"""


RETRAIN_AND_PROMOTE = f"""
WITH {sql.SPECIMENS}, {sql.LATEST_LABELS},
updated AS (
    SELECT 0 AS g, id, coalesce(label, {sql.LABEL}) AS label, [{sql.FEATURE_COLUMNS}] AS v
    FROM ({REGISTRY_UPSERT}) LEFT JOIN latest_labels USING (id)),
{sql.holdout_split("dealt", f"(FROM updated WHERE label IS NOT NULL AND {sql.is_complete('v')})")},
unseen AS (FROM dealt WHERE role = 'test'),
{_model_evaluation_ctes("current", "usable ANTI JOIN unseen USING (id)")},
{_model_evaluation_ctes("candidate", "dealt WHERE role = 'train'")}
SELECT *, row_number() OVER (ORDER BY f1_pct DESC, model = 'current' DESC) = 1 AS chosen
FROM (FROM current_model UNION ALL FROM candidate_model)"""

OUT_OF_FOLD_PREDICTIONS = f"""
WITH {sql.SPECIMENS}, {sql.fold_splits("folds", "usable", at_least=5)},
{sql.predictions("calls", "folds", sql.config(22, "distance", 2), own_bounds=False)}
SELECT id, s AS fold, label, for_1 / (for_0 + for_1) AS share_1, prediction FROM calls"""

MULTICLASS_KNN_CONFUSION = f"""
WITH vectors AS (
    SELECT 0 AS g, 0 AS s, vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE label IS NOT NULL AND {sql.is_complete("embedding", 64)}),
{sql.holdout_split("split", "vectors")}, {sql.nearest("near", "split", "(SELECT 2 AS p)", own_bounds=True)},
calls AS (
    SELECT id, label, vote AS prediction FROM near WHERE rank <= 22 GROUP BY id, label, vote
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, vote) = 1)
SELECT label, prediction, count(id) AS n_rows
FROM (FROM (SELECT DISTINCT label FROM vectors), (SELECT DISTINCT label AS prediction FROM vectors))
LEFT JOIN calls USING (label, prediction) WHERE EXISTS (FROM calls) GROUP BY ALL"""
