"""DuckDB SQL equivalents of the queries in `files`."""

from nearlab.protocol import FEATURES
from nearlab.queries import sql_parts as sql

_CELL_PATTERN = '("([^"]|"")*"|[^",]*)'
_NUMERIC_FEATURES = ", ".join(f"{sql.number(name)} AS {name}" for name in FEATURES)
_CELLS_BY_HEADER = ", ".join(
    f"cells[list_position(header, '{name}')] AS {name}"
    for name in ("id", "diagnosis", *FEATURES)
)

PARSED_FILES = rf"""
lines AS MATERIALIZED (
    SELECT upload_id, line_no::INT AS line_no, CASE WHEN regexp_full_match(line, '{_CELL_PATTERN}(,{_CELL_PATTERN})*') THEN
        list_transform(regexp_extract_all(line || ',', '{_CELL_PATTERN},', 1),
            lambda c: CASE WHEN starts_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END) END AS cells
    FROM (SELECT upload_id, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
        FROM (SELECT upload_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS pieces
            FROM csv_uploads))
    WHERE line <> ''),
headers AS (
    SELECT upload_id, line_no AS header_no, cells AS header FROM lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY upload_id)),
records AS (
    SELECT *, coalesce(len(cells) <= len(header), false) AS sound
    FROM lines JOIN headers USING (upload_id) WHERE line_no > header_no),
typed AS MATERIALIZED (
    SELECT upload_id, line_no, {sql.parse_integer("id")} AS id,
        CASE WHEN NOT {sql.is_missing("diagnosis")} THEN diagnosis END AS diagnosis, {_NUMERIC_FEATURES}
    FROM (SELECT upload_id, line_no, {_CELLS_BY_HEADER} FROM records WHERE sound)),
usable AS (
    SELECT 0 AS g, upload_id, line_no, id, diagnosis, {sql.LABEL} AS label, [{sql.FEATURE_COLUMNS}] AS v FROM typed
    WHERE id IS NOT NULL AND label IS NOT NULL AND {sql.is_complete("v")}),
patients AS MATERIALIZED (FROM usable QUALIFY row_number() OVER (PARTITION BY id ORDER BY upload_id, line_no) = 1)"""

CSV_INGEST = f"WITH {PARSED_FILES} FROM typed"

SCHEMA_PROFILE = f"""
WITH {PARSED_FILES},
tallies AS (
    SELECT upload_id, i, column_name, count(line_no) AS n_rows,
        count(*) FILTER (NOT {sql.is_missing("cells[i]")}) AS non_null,
        count({sql.parse_integer("cells[i]")}) AS n_integers, count({sql.number("cells[i]")}) AS n_numbers
    FROM (SELECT upload_id, generate_subscripts(header, 1) AS i, unnest(header) AS column_name FROM headers)
    LEFT JOIN (FROM records WHERE sound) USING (upload_id) GROUP BY ALL)
SELECT upload_id, (i - 1)::INT AS position, column_name,
    CASE WHEN n_rows = 0 THEN 'string' WHEN n_integers = n_rows THEN 'long' WHEN n_numbers = non_null THEN 'double'
        ELSE 'string' END AS inferred_type, non_null, n_rows
FROM tallies"""

EXPLORATION_REPORT = f"""
WITH {PARSED_FILES}, {sql.unpivot_features("readings", "patients")}, {sql.histograms("bars", "readings")},
{sql.densities("curves", "readings")}, {sql.outlier_steps("survivors", "patients")}, {sql.correlation_pruning("survivors")}
SELECT 'classes' AS chart, diagnosis AS series, 0 AS point, count(*)::DOUBLE AS x,
    {sql.percent("count(*)", "SELECT count(*) FROM patients")} AS y
FROM patients GROUP BY diagnosis
UNION ALL SELECT 'histogram', feature, bin, bin_lo, density FROM bars
UNION ALL SELECT 'density', feature, point, x, density FROM curves
UNION ALL SELECT 'correlation', feature_a, feature_b[2:]::INT, NULL, r FROM first_order"""

CSV_TO_MODEL_READY = f"""
WITH {PARSED_FILES}, {sql.cleaned_split("patients")}, {sql.correlation_pruning("survivors")}
SELECT id, role, label, v AS features, kept_names, list_select(v, places) AS kept_features FROM split, kept"""

STUDY_LEADERBOARD = f"""
WITH {PARSED_FILES}, {sql.cleaned_split("patients")}, {sql.search("board", "training")}
SELECT k, weight, p, mean_f1, rank FROM board"""

DIAGNOSIS_STUDY = f"""
WITH {PARSED_FILES}, {sql.cleaned_split("patients")},
{sql.search("by_folds", "training")}, {sql.search("by_bootstrap", "training", bootstrap=True)},
winners AS (
    SELECT 'KFolds' AS method, k, weight, p FROM by_folds WHERE rank = 1
    UNION ALL SELECT 'Bootstrap', k, weight, p FROM by_bootstrap WHERE rank = 1),
{sql.holdout("tested", "split", "winners")},
results AS (SELECT method, k, weight, p, accuracy_pct, f1_pct FROM winners JOIN tested USING (k, weight, p))
FROM results
UNION ALL
SELECT 'ABS(Difference)', NULL, NULL, NULL,
    round(max(accuracy_pct) - min(accuracy_pct), 4), round(max(f1_pct) - min(f1_pct), 4)
FROM results HAVING count(*) = 2"""
