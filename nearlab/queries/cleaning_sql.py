"""DuckDB SQL equivalents of the queries in `cleaning`."""

from nearlab.protocol import FEATURES
from nearlab.queries import sql_parts as sql

_VERDICTS = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, id, lo, hi, verdict FROM survivors_{name}"
    for name in FEATURES
)

REGISTRY_FENCES = f"""{sql.SPECIMENS}, {sql.unpivot_features("readings", "registry")},
fences AS (SELECT feature, {sql.fence_aggregates("x")} FROM readings GROUP BY feature)"""

QUANTILE_FENCES = f"""
WITH {REGISTRY_FENCES}
SELECT feature, count(*) FILTER (isfinite(x)) AS n, q15, q85, lo, hi,
    count(*) FILTER ({sql.outlier_reason("x")} = 'below') AS n_below,
    count(*) FILTER ({sql.outlier_reason("x")} = 'above') AS n_above
FROM unnest({sql.FEATURE_NAMES}) t(feature) LEFT JOIN fences USING (feature) LEFT JOIN readings USING (feature)
GROUP BY feature, q15, q85, lo, hi"""

FENCE_FILTER = f"""
WITH {REGISTRY_FENCES}
SELECT id, diagnosis, f04 FROM specimens, fences WHERE feature = 'f04' AND {sql.outlier_reason("f04")} IS NULL"""

REMOVE_OUTLIERS = f"""
WITH {sql.SPECIMENS}, {sql.outlier_steps("survivors", "registry")}
SELECT id, diagnosis, row_number() OVER (ORDER BY id) - 1 AS row_index FROM survivors"""

OUTLIER_TRACE = f"""
WITH {sql.SPECIMENS}, {sql.outlier_steps("survivors", "registry")}
SELECT feature, count(id) AS n_before, lo, hi, count(*) FILTER (verdict = 'not_finite') AS n_not_finite,
    count(*) FILTER (verdict = 'below') AS n_below, count(*) FILTER (verdict = 'above') AS n_above,
    count(id) FILTER (verdict IS NULL) AS n_after
FROM unnest({sql.FEATURE_NAMES}) t(feature) LEFT JOIN ({_VERDICTS}) USING (feature) GROUP BY feature, lo, hi"""

REMOVE_OUTLIERS_BY_LAB = f"""
WITH {sql.SPECIMENS}, {sql.outlier_steps("survivors", "(SELECT lab_id AS g, id, v FROM registry)")}
SELECT id, lab_id, feature AS removed_by
FROM specimens LEFT JOIN (FROM ({_VERDICTS}) WHERE verdict IS NOT NULL) USING (id)"""

STAGE_COUNTS = f"""
WITH {sql.SPECIMENS}, {sql.cleaned_split("usable")}
SELECT 'loaded' AS stage, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive FROM registry
UNION ALL SELECT 'usable', count(*), count(*) FILTER (label = 1) FROM usable
UNION ALL SELECT 'without_outliers', count(*), count(*) FILTER (label = 1) FROM survivors
UNION ALL SELECT 'train', count(*), count(*) FILTER (label = 1) FROM training
UNION ALL SELECT 'test', count(*), count(*) FILTER (label = 1) FROM split WHERE role = 'test'"""
