"""Shared SQL fragments for the DuckDB reference queries in the `*_sql` modules.

The reference queries are deliberately naive: they sort whole tables, compare all pairs and remove outliers one
feature at a time. The tests check the Spark jobs against them on small datasets. Unless noted otherwise, each
function returns common table expressions (CTEs), the last of which is called `name`.
"""

from __future__ import annotations

from nearlab.functions.cells import MISSING_TOKENS
from nearlab.protocol import FEATURES, SEED

FEATURE_COLUMNS = ", ".join(FEATURES)
FEATURE_NAMES = "[" + ", ".join(f"'{name}'" for name in FEATURES) + "]"
LABEL = "(CASE diagnosis WHEN 'M' THEN 1 WHEN 'B' THEN 0 END)"
CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp"""
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
ACCURACY = "((tp + tn) / nullif(tn + fp + fn + tp, 0))"
LEADERBOARD_ORDER = "round(round(mean_f1, 12)::DECIMAL(18, 12), 6) DESC, k, weight, p"
GRID = """(SELECT k::INT AS k, weight, p
    FROM range(1, 31) a(k), (VALUES ('uniform'), ('distance')) b(weight), (VALUES (1), (2)) c(p))"""


def is_missing(column: str) -> str:
    """Return a predicate that checks whether `column` is null or a missing-value token."""
    return f"coalesce({column} IN {MISSING_TOKENS}, true)"


def number(column: str) -> str:
    """Return an expression that parses `column` as a DOUBLE, or null if it is not numeric."""
    pattern = (
        r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *"
    )
    return f"(CASE WHEN regexp_full_match({column}, '{pattern}') THEN trim({column}, ' ')::DOUBLE END)"


def parse_integer(column: str) -> str:
    """Return an expression that parses `column` as a BIGINT, or null if it is invalid or out of range."""
    return f"(CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({column}, ' ') AS BIGINT) END)"


def percent(numerator: str, denominator: str, digits: int = 2) -> str:
    """Return an expression for a percentage, rounded half up to `digits` decimal places."""
    return f"((({numerator})::HUGEINT * {200 * 10**digits} + ({denominator})) // nullif(2 * ({denominator}), 0) / {10**digits})"


def is_complete(vector: str, n_features: int = len(FEATURES)) -> str:
    """Return a predicate that checks whether `vector` has exactly `n_features` elements, all finite."""
    return f"coalesce(len({vector}) = {n_features} AND len(list_filter({vector}, lambda x: isfinite(x))) = {n_features}, false)"


def outlier_reason(value: str) -> str:
    """Return an expression for the reason `value` is an outlier, or null. Requires the columns `lo` and `hi`."""
    return f"""(CASE WHEN NOT coalesce(isfinite({value}), false) THEN 'not_finite'
        WHEN {value} < lo - 1e-12 * abs(lo) THEN 'below' WHEN {value} > hi + 1e-12 * abs(hi) THEN 'above' END)"""


def fence_aggregates(value: str) -> str:
    """Return aggregate expressions for the 15th and 85th percentiles and the outlier fences `lo` and `hi`."""
    return f"""quantile_cont({value}, 0.15::DOUBLE) FILTER (isfinite({value})) AS q15,
        quantile_cont({value}, 0.85::DOUBLE) FILTER (isfinite({value})) AS q85,
        q15 - 1.5 * (q85 - q15) AS lo, q85 + 1.5 * (q85 - q15) AS hi"""


PERCENT_SCORES = f"""{percent("tp + tn", "tn + fp + fn + tp", 4)} AS accuracy_pct,
    coalesce({percent("2 * tp", "2 * tp + fp + fn", 4)}, 0) AS f1_pct"""

# Column conventions: `v` is the feature vector and `g` is the grouping key.
SPECIMENS = f"""
registry AS (SELECT 0 AS g, id, diagnosis, {LABEL} AS label, lab_id, [{FEATURE_COLUMNS}] AS v FROM specimens),
usable AS (SELECT * FROM registry WHERE label IS NOT NULL AND {is_complete("v")})"""
REQUESTS = f"""
requests AS (SELECT DISTINCT request_id, id, lab_id, features AS v FROM scan_requests WHERE {is_complete("features")})"""
LATEST_LABELS = f"""
latest_labels AS (
    SELECT id, {LABEL} AS label, report_id, reported_at FROM pathology_reports
    WHERE id IS NOT NULL AND label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1)"""


def unpivot_features(name: str, source: str) -> str:
    return f"{name} AS (SELECT id, unnest({FEATURE_NAMES}) AS feature, unnest(v) AS x FROM {source})"


def outlier_steps(name: str, source: str) -> str:
    """Remove outliers feature by feature. `{name}_<feature>` holds each step's input with `lo`, `hi` and `verdict`."""
    ctes, step_input = [], source
    for position, feature in enumerate(FEATURES, 1):
        value = f"v[{position}]"
        ctes.append(
            f"""{name}_{feature} AS MATERIALIZED (
            SELECT r.*, lo, hi, {outlier_reason(value)} AS verdict FROM {step_input} r
            JOIN (SELECT g, {fence_aggregates(value)} FROM {step_input} GROUP BY g) f ON r.g IS NOT DISTINCT FROM f.g)"""
        )
        step_input = f"(SELECT * EXCLUDE (lo, hi, verdict) FROM {name}_{feature} WHERE verdict IS NULL)"
    return ",\n".join([*ctes, f"{name} AS MATERIALIZED {step_input}"])


def histograms(name: str, feature_values: str) -> str:
    return f"""
{name}_layout AS (
    SELECT feature, count(*) AS n, min(x) AS low, max(x) - min(x) AS span,
        quantile_cont(x, 0.75::DOUBLE) - quantile_cont(x, 0.25::DOUBLE) AS iqr,
        (CASE WHEN span = 0 THEN 1 WHEN iqr = 0 THEN least(floor(sqrt(n)), 50)
            ELSE least(ceil(span / (2 * iqr * pow(n, -1 / 3))), 50) END)::INT AS bins
    FROM {feature_values} WHERE isfinite(x) GROUP BY feature),
{name}_counts AS (
    SELECT feature, CASE WHEN span = 0 THEN 0 ELSE least(floor(bins * (x - low) / span + 1e-9), bins - 1) END AS bin,
        count(*) AS found
    FROM {feature_values} JOIN {name}_layout USING (feature) WHERE isfinite(x) GROUP BY ALL),
{name} AS (
    SELECT feature, bin::INT AS bin, low + span * bin / bins AS bin_lo, low + span * (bin + 1) / bins AS bin_hi,
        coalesce(found, 0) AS n_values, n_values / nullif(n * span / bins, 0) AS density
    FROM (SELECT *, unnest(range(bins)) AS bin FROM {name}_layout) LEFT JOIN {name}_counts USING (feature, bin))"""


def densities(name: str, feature_values: str) -> str:
    return f"""
{name}_grid AS (
    SELECT feature, h, point::INT AS point, low - 3 * h + point * (high - low + 6 * h) / 199 AS place
    FROM (SELECT feature, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h
        FROM {feature_values} WHERE isfinite(x) GROUP BY feature HAVING low < high), range(200) t(point)),
{name} AS (
    SELECT feature, point, place AS x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
    FROM (SELECT feature, point, place, avg(exp(-pow((place - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
        FROM {name}_grid JOIN {feature_values} USING (feature) WHERE isfinite(x) GROUP BY ALL))"""


def correlations(name: str, feature_values: str) -> str:
    finite_filter = "FILTER (isfinite(a.x) AND isfinite(b.x))"
    return f"""
{name} AS MATERIALIZED (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) {finite_filter} AS n_rows,
        CASE WHEN min(a.x) {finite_filter} < max(a.x) {finite_filter} AND min(b.x) {finite_filter} < max(b.x) {finite_filter}
            THEN corr(a.x, b.x) {finite_filter} END AS r
    FROM {feature_values} a JOIN {feature_values} b USING (id) GROUP BY a.feature, b.feature)"""


def correlation_pruning(source: str) -> str:
    """Return the CTEs `first_order`, `second_order`, `keep_mask` and `kept` for dropping correlated features.

    `kept` holds the retained features as a list of indices (`places`) and a comma-separated string (`kept_names`).
    """
    return f"""
{unpivot_features("correlated_values", f"(SELECT id::TEXT AS id, v FROM {source} UNION ALL SELECT 'blank', NULL)")},
{correlations("first_order", "correlated_values")},
{correlations("second_order", "(SELECT feature_a AS id, feature_b AS feature, r AS x FROM first_order)")},
keep_mask AS (
    SELECT feature_a AS feature, count(*) FILTER (
            feature_a <> feature_b AND round(abs(f.r), 12) > 0.8 AND round(abs(f.r), 12) < 1
            AND round(abs(s.r), 12) > 0.8 AND round(abs(s.r), 12) < 1)::INT AS n_partners, n_partners = 0 AS keep
    FROM first_order f JOIN second_order s USING (feature_a, feature_b) GROUP BY feature_a),
kept AS (
    SELECT coalesce(list(list_position({FEATURE_NAMES}, feature) ORDER BY feature), []) AS places,
        coalesce(string_agg(feature, ',' ORDER BY feature), '') AS kept_names
    FROM keep_mask WHERE keep)"""


def holdout_split(name: str, source: str) -> str:
    return f"""
{name} AS MATERIALIZED (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('{SEED}:split:' || id)) <= ceil(count(*) OVER () / 5)
        THEN 'test' ELSE 'train' END AS role
    FROM {source})"""


def fold_splits(name: str, source: str, at_least: int = 0) -> str:
    """Repeat each row once per fold `s` with its `role`, skipping groups with fewer than `at_least` rows."""
    return f"""
{name} AS MATERIALIZED (
    SELECT g, s::INT AS s, CASE WHEN s = fold THEN 'validation' ELSE 'train' END AS role, id, label, v
    FROM (SELECT *, ntile(5) OVER (PARTITION BY g ORDER BY md5('{SEED}:fold:' || id)) AS fold FROM {source}
        QUALIFY count(*) OVER (PARTITION BY g) >= {at_least}), range(1, 6) t(s))"""


def bootstrap_splits(name: str, source: str) -> str:
    """Select the sampled and out-of-bag rows for each iteration `s`. `{name}_draws` holds only the sampled rows."""
    return f"""
{name}_rows AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS place, count(*) OVER () AS n FROM {source}),
{name}_picks AS MATERIALIZED (
    SELECT s::INT AS s, draw, ('0x' || md5('{SEED}:boot:' || s || ':' || draw)[:15])::BIGINT % n AS place
    FROM (SELECT place + 1 AS draw, n FROM {name}_rows WHERE place < 4 * n // 5), range(1, 6) t(s)),
{name}_draws AS MATERIALIZED (SELECT s, draw, id, label, v FROM {name}_picks JOIN {name}_rows USING (place)),
{name} AS MATERIALIZED (
    SELECT 0 AS g, s, 'train' AS role, id, label, v FROM {name}_draws
    UNION ALL
    SELECT 0, s::INT, 'validation', id, label, v FROM {source} r, range(1, 6) t(s)
    WHERE NOT EXISTS (FROM {name}_draws d WHERE d.s = t.s AND d.label = r.label AND d.v = r.v))"""


def scaled_splits(name: str, splits: str, own_bounds: bool) -> str:
    """Min-max scale `splits`, which must have the columns `g`, `s`, `role`, `id`, `label` and `v`.

    If `own_bounds` is true, each role is scaled independently; otherwise all roles use the training bounds.
    """
    return f"""
{name}_bounds AS (
    SELECT g, s, role, list(low ORDER BY i) AS lows, list(coalesce(nullif(high - low, 0), 1) ORDER BY i) AS spans
    FROM (SELECT g, s, role, i, min(x) AS low, max(x) AS high
        FROM (SELECT g, s, role, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM {splits}) GROUP BY ALL)
    GROUP BY ALL),
{name} AS MATERIALIZED (
    SELECT r.g, r.s, r.role, id, label, list_transform(v, lambda x, i: (x - lows[i]) / spans[i]) AS v
    FROM {splits} r JOIN {name}_bounds b
        ON r.g = b.g AND r.s = b.s AND b.role = {"r.role" if own_bounds else "'train'"})"""


def distance(left: str, right: str, p: str) -> str:
    """Return an expression for the Manhattan distance if `p` is 1, or the Euclidean distance otherwise."""
    abs_diffs = f"list_transform({left}, lambda x, i: abs(x - {right}[i]))"
    return f"(CASE WHEN {p} = 1 THEN list_sum({abs_diffs}) ELSE sqrt(list_sum(list_transform({abs_diffs}, lambda d: d * d))) END)"


def nearest(name: str, splits: str, configs: str, own_bounds: bool) -> str:
    """Find each non-training row's 30 nearest training rows in the same group and split, per metric in `configs`.

    `{name}_lists` holds the neighbours in the list column `near`, with one list per row and metric.
    """
    return f"""
{scaled_splits(f"{name}_scaled", splits, own_bounds)},
{name}_asked AS MATERIALIZED (FROM {name}_scaled, (SELECT DISTINCT p FROM {configs}) WHERE role <> 'train'),
{name}_lists AS MATERIALIZED (
    SELECT q.g, q.s, q.id, q.label, p,
        min({{distance: {distance("q.v", "t.v", "p")}, neighbour_id: t.id, vote: t.label}}, 30) AS near
    FROM {name}_asked q JOIN {name}_scaled t USING (g, s)
    WHERE t.role = 'train' GROUP BY q.g, q.s, q.id, q.label, p),
{name} AS (
    SELECT g, s, id, label, p, generate_subscripts(near, 1)::INT AS rank, unnest(near, recursive := true)
    FROM {name}_lists)"""


def predictions(name: str, splits: str, configs: str, own_bounds: bool) -> str:
    """Compute the weighted vote totals `for_0` and `for_1` and the `prediction` per scored row and configuration."""
    vote_weight = """(CASE WHEN weight = 'uniform' THEN 1 WHEN near[1].distance = 0 THEN (n.distance = 0)::INT
        ELSE 1 / n.distance END)"""
    return f"""
{nearest(f"{name}_near", splits, configs, own_bounds)},
{name} AS MATERIALIZED (
    SELECT g, s, id, label, k, weight, p,
        list_sum(list_transform(near[:k], lambda n: {vote_weight} * (1 - n.vote))) AS for_0,
        list_sum(list_transform(near[:k], lambda n: {vote_weight} * n.vote)) AS for_1, (for_1 > for_0)::INT AS prediction
    FROM {name}_near_lists JOIN (SELECT DISTINCT k, weight, p FROM {configs}) USING (p))"""


def config(k: int, weight: str, p: int) -> str:
    """Return a single-row subquery with the given hyperparameters."""
    return f"(SELECT {k} AS k, '{weight}' AS weight, {p} AS p)"


def search(
    name: str, source: str, bootstrap: bool = False, own_bounds: bool = True
) -> str:
    """Build the grid search leaderboard for each group. `{name}_scores` holds the per-split scores."""
    splits = (
        bootstrap_splits(f"{name}_splits", source)
        if bootstrap
        else fold_splits(f"{name}_splits", source)
    )
    return f"""
{splits},
{predictions(f"{name}_calls", f"{name}_splits", GRID, own_bounds)},
{name}_scores AS (
    SELECT g, k, weight, p, s::INT AS s, tn + fp + fn + tp AS n_scored, {F1} AS f1
    FROM (FROM (SELECT g FROM {source} WHERE len(v) > 0 GROUP BY g HAVING count(*) >= 5), {GRID}, range(1, 6) t(s))
    LEFT JOIN (SELECT g, k, weight, p, s, {CONFUSION_COUNTS} FROM {name}_calls GROUP BY ALL) USING (g, k, weight, p, s)),
{name} AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY g ORDER BY {LEADERBOARD_ORDER})::INT AS rank
    FROM (SELECT g, k, weight, p, avg(f1) AS mean_f1 FROM {name}_scores GROUP BY ALL))"""


def holdout(name: str, split: str, configs: str, own_bounds: bool = True) -> str:
    return f"""
{predictions(f"{name}_calls", f"(SELECT 0 AS s, * FROM {split})", configs, own_bounds)},
{name} AS (
    SELECT *, {PERCENT_SCORES}
    FROM (SELECT k, weight, p, (SELECT count(*) FROM {split} WHERE role = 'train') AS n_train,
            count(*) AS n_test, {CONFUSION_COUNTS}
        FROM {name}_calls GROUP BY k, weight, p))"""


def cleaned_split(source: str) -> str:
    """Return the CTEs `survivors` (outliers removed), `split` (train/test assignments) and `training` (train rows)."""
    return f"""{outlier_steps("survivors", source)}, {holdout_split("split", "survivors")},
training AS (SELECT * EXCLUDE (role) FROM split WHERE role = 'train')"""
