"""DuckDB reference SQL for the queries in `preparation`."""

from nearlab.protocol import FEATURES
from nearlab.queries import sql_parts as sql

_FOLDS = f"{sql.SPECIMENS}, {sql.fold_splits('folds', 'usable')}"
_SAMPLES = f"{sql.SPECIMENS}, {sql.bootstrap_splits('samples', 'usable')}"
_FINITE_FEATURES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in FEATURES
)
_SCALED_FEATURES = ", ".join(
    f"({name} - min({name}) OVER ()) / coalesce(nullif(max({name}) OVER () - min({name}) OVER (), 0), 1) AS {name}"
    for name in FEATURES
)

SELECT_FEATURES = f"SELECT diagnosis, {sql.FEATURE_COLUMNS} FROM specimens"

ENCODE_LABEL = f"SELECT id, diagnosis, {sql.LABEL} AS label FROM specimens"

ASSEMBLE_FEATURES = f"""
WITH {sql.SPECIMENS}
SELECT id, label, list_transform(v, lambda x: nullif(x, 'NaN')) AS features,
    label IS NOT NULL AND {sql.is_complete("v")} AS usable
FROM registry"""

MINMAX_SCALE = (
    f"SELECT id, {_SCALED_FEATURES} FROM (SELECT id, {_FINITE_FEATURES} FROM specimens)"
)

ATTACH_LABELS = f"""
WITH {sql.LATEST_LABELS}
SELECT DISTINCT request_id, id, report_id, label FROM scan_requests LEFT JOIN latest_labels USING (id)"""

TRAIN_TEST_SPLIT = f"WITH {sql.SPECIMENS}, {sql.holdout_split('split', 'usable')} SELECT id, label, role FROM split"

KFOLD_ASSIGN = (
    f"WITH {_FOLDS} SELECT id, label, s AS fold FROM folds WHERE role = 'validation'"
)

KFOLD_EXPAND = f"WITH {_FOLDS} SELECT s AS fold, role, id, label FROM folds"

KFOLD_SCALER_BOUNDS = f"""
WITH {_FOLDS}
SELECT s AS fold, role, feature, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value
FROM (SELECT s, role, unnest({sql.FEATURE_NAMES}) AS feature, unnest(v) AS x FROM folds) GROUP BY ALL"""

BOOTSTRAP_SAMPLE = (
    f"WITH {_SAMPLES} SELECT s AS iteration, draw, id, label FROM samples_draws"
)

OUT_OF_BAG = f"WITH {_SAMPLES} SELECT s AS iteration, id, label FROM samples WHERE role = 'validation'"
