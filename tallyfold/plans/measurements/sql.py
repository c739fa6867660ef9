"""DuckDB SQL reference queries that the tests compare with the exact wide-table job results."""

# CTE that assembles a wide table's feature columns into one list, replacing NaN with null.
PACKED = """
packed AS (
    SELECT {columns}, [if(isnan(x), NULL, x) FOR x IN raw] AS features
    FROM (SELECT {columns}, list_value(*COLUMNS('^f[0-9]+$')) AS raw FROM {table})
)"""
PACKED_TRAIN = PACKED.format(columns="id, target", table="wide_train")
PACKED_TEST = PACKED.format(columns="id", table="wide_test")

LISTED_KEYS = (
    "listed AS (SELECT DISTINCT id, fold FROM holdout_keys WHERE fold BETWEEN 1 AND 3)"
)

FEATURE_VALUES = f"""{PACKED_TRAIN},
cells AS (
    SELECT target, 'f' || (generate_subscripts(features, 1) - 1) AS feature, unnest(features) AS x
    FROM packed
)"""

# CTEs that apply every saved model to each row of ``packed`` with no missing features.
MODEL_SCORES = """
whole AS (SELECT * FROM packed WHERE list_count(features) = len(features)),
walk(id, model_name, node) AS (
    SELECT id, model_name, nodes[1] FROM whole JOIN saved_models ON family = 'decision_tree'
    UNION ALL
    SELECT id, model_name, nodes[
        1 + if(features[node.feature + 1] <= node.threshold, node.left_node, node.right_node)]
    FROM walk JOIN whole USING (id) JOIN saved_models USING (model_name) WHERE node.feature >= 0
),
margins AS (
    SELECT id, model_name, family, fold,
        intercept + list_dot_product(weights, [coalesce(x, 0) FOR x IN features]) AS margin
    FROM whole JOIN saved_models ON family <> 'decision_tree'
),
scores AS (
    SELECT id, model_name, family, fold,
        if(family IN ('lasso', 'bayes'), margin, (margin > 0)::INT) AS score
    FROM margins
    UNION ALL
    SELECT id, model_name, family, fold, node.label
    FROM walk JOIN saved_models USING (model_name) WHERE node.feature < 0
)"""

STITCHED = f"""{PACKED_TRAIN}, {LISTED_KEYS}, {MODEL_SCORES},
stitched AS (
    SELECT id, any_value(target) AS target, fold,
        max(score) FILTER (family = 'logistic')::INT AS score_logistic,
        max(score) FILTER (family = 'svm_linear')::INT AS score_svm_linear,
        max(score) FILTER (family = 'svm_poly')::INT AS score_svm_poly,
        max(score) FILTER (family = 'lasso') AS score_lasso,
        max(score) FILTER (family = 'decision_tree')::INT AS score_decision_tree,
        max(score) FILTER (family = 'bayes') AS score_bayes,
        if(score_logistic + score_svm_linear + score_decision_tree >= 2, 1, 0) AS score_final
    FROM packed
    LEFT JOIN (SELECT id, min(fold) AS fold FROM listed GROUP BY id) USING (id)
    LEFT JOIN scores USING (id, fold)
    GROUP BY id, fold
),
predictions AS (
    SELECT id, target,
        unnest(['logistic', 'svm_linear', 'svm_poly', 'lasso', 'decision_tree', 'bayes', 'final'])
            AS model,
        unnest([score_logistic, score_svm_linear, score_svm_poly, score_lasso, score_decision_tree,
            score_bayes, score_final]) AS score
    FROM stitched WHERE score_logistic IS NOT NULL
),
matches AS (
    SELECT model, id, target::INT AS target, score FROM predictions
    WHERE model <> 'bayes' AND target = if(model = 'lasso', (score > 0.5)::INT, score)
)"""

WIDE_CSV_ASSEMBLE = f"""
WITH {PACKED_TRAIN}
SELECT id, if(isnan(target), NULL, target) AS label, features,
    (len(features) - list_count(features))::INT AS missing_features
FROM packed"""

DESCRIBE_FEATURES = f"""
WITH {FEATURE_VALUES},
named AS (
    SELECT feature AS column_name, x FROM cells
    UNION ALL SELECT 'target', if(isnan(target), NULL, target) FROM packed
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (SELECT column_name FROM (DESCRIBE wide_train) WHERE column_name <> 'id')
LEFT JOIN named USING (column_name) GROUP BY column_name"""

# CTEs that compute a ten-bin histogram of ``measured.x`` per ``variable`` and ``cohort``.
RANGED_HISTOGRAMS = """
ranged AS (
    SELECT *, if(low = high, low - 0.5, low) AS lo, if(low = high, high + 0.5, high) AS hi FROM (
        SELECT *, min(x) OVER (PARTITION BY variable) AS low,
            max(x) OVER (PARTITION BY variable) AS high
        FROM measured
    )
),
binned AS (
    SELECT variable, cohort, least(9, floor(10 * (x - lo) / (hi - lo) + 1e-9))::INT AS bin,
        count(*) AS filled
    FROM ranged GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(10))::INT AS bin
    FROM (SELECT variable, cohort, lo, hi, count(*) AS total FROM ranged GROUP BY ALL)
),
histograms AS (
    SELECT variable, cohort, bin, lo, hi, coalesce(filled, 0) AS row_count,
        coalesce(filled, 0) / total / ((hi - lo) / 10) AS density
    FROM grid LEFT JOIN binned USING (variable, cohort, bin)
)"""

FEATURE_HISTOGRAMS_BY_CLASS = f"""
WITH {FEATURE_VALUES},
measured AS (
    SELECT feature AS variable, target::INT AS cohort, x FROM cells
    WHERE target IN (0, 1) AND x IS NOT NULL
),
{RANGED_HISTOGRAMS}
SELECT variable AS feature, cohort AS target, * EXCLUDE (variable, cohort) FROM histograms"""

SELECT_HOLDOUT_ROWS = f"""
WITH {PACKED_TRAIN}, {LISTED_KEYS}
SELECT fold, id, target, features FROM packed JOIN listed USING (id)"""

FOLD_CLASS_COUNTS = f"""
WITH {LISTED_KEYS},
cells(fold, target) AS (VALUES (1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 1))
SELECT cells.fold, cells.target, count(id) AS row_count,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY cells.fold), 0) AS share
FROM cells
LEFT JOIN (SELECT id, fold, target FROM wide_train JOIN listed USING (id)) USING (fold, target)
GROUP BY cells.fold, cells.target"""

_VOTER_COLUMNS = ", ".join(
    f"max(score) FILTER (model_name = '{family}_fold_{fold}')::INT AS {family}_fold_{fold}"
    for family in ("logistic", "decision_tree", "svm_linear")
    for fold in (1, 2, 3)
)

SCORE_WITH_FOLD_MODELS = f"""
WITH RECURSIVE {PACKED_TEST}, {MODEL_SCORES}
SELECT id, {_VOTER_COLUMNS} FROM packed LEFT JOIN scores USING (id) GROUP BY id"""

SAVED_MODEL_VOTES = f"""
WITH RECURSIVE {PACKED_TEST}, {MODEL_SCORES}
SELECT id, sum(score) FILTER (family IN ('logistic', 'decision_tree', 'svm_linear'))::INT AS votes,
    if(votes >= 5, 1, 0) AS score_final
FROM packed LEFT JOIN scores USING (id) GROUP BY id"""

STITCH_FOLD_SCORES = f"WITH RECURSIVE {STITCHED} SELECT * FROM stitched"

MATCHING_PREDICTIONS = f"WITH RECURSIVE {STITCHED} SELECT * FROM matches"

MATCHING_ALL_BUT_LAST = f"""
WITH RECURSIVE {STITCHED}
SELECT model, id, target FROM matches WHERE model <> 'final'
QUALIFY id < max(id) OVER (PARTITION BY model)"""

FOLD_MODEL_ACCURACY = f"""
WITH RECURSIVE {PACKED_TRAIN}, {LISTED_KEYS}, {MODEL_SCORES},
answers AS (
    SELECT model_name, target, (score > 0.5)::INT = target AS is_right
    FROM scores JOIN listed USING (id, fold) JOIN packed USING (id) WHERE target IN (0, 1)
)
SELECT model_name, family, fold, count(target) AS eval_rows, count(*) FILTER (is_right) AS correct,
    avg(is_right::INT) AS accuracy, greatest(avg(target), 1 - avg(target)) AS baseline_accuracy
FROM saved_models LEFT JOIN answers USING (model_name) GROUP BY model_name, family, fold"""

HELD_OUT_CONFUSION = f"""
WITH RECURSIVE {STITCHED}
SELECT model, count(*) FILTER (target = 1 AND score > 0.5) AS true_positives,
    count(*) FILTER (target = 0 AND score > 0.5) AS false_positives,
    count(*) FILTER (target = 1 AND score <= 0.5) AS false_negatives,
    count(*) FILTER (target = 0 AND score <= 0.5) AS true_negatives,
    avg(target) FILTER (score > 0.5) AS "precision",
    avg((score > 0.5)::INT) FILTER (target = 1) AS recall
FROM predictions WHERE target IN (0, 1) GROUP BY model"""
