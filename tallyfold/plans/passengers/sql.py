"""DuckDB reference queries that tests compare with the deterministic passenger job results."""

from tallyfold.plans.measurements.sql import RANGED_HISTOGRAMS
from tallyfold.plans.passengers.table import ONE_HOT_COLUMNS, TEXT_COLUMNS
from tallyfold.plans.retail.sql import CSV_FIELDS

ALL_PASSENGERS = """
passengers AS (
    SELECT 'train' AS dataset, * FROM passengers_train
    UNION ALL SELECT 'eval', * FROM passengers_eval
)"""

VALIDATED_PASSENGERS = f"""{CSV_FIELDS.format(table="passenger_csv")},
statuses AS (
    SELECT record_id, CASE
        WHEN coalesce(len(fields), 0) < 10 THEN 'malformed'
        WHEN list_bool_and([
            regexp_full_match(fields[n], '-?[0-9]{{1,18}}([.][0-9]+)?') FOR n IN [1, 3, 4, 5, 6]
        ]) THEN 'ok'
        ELSE 'bad_number' END AS status,
        CASE WHEN status = 'ok' THEN fields END AS kept
    FROM fielded WHERE record_no > 0
),
validated AS (
    SELECT record_id, status, kept[1]::DOUBLE AS survived,
        if(status = 'ok', coalesce(list_position(['male', 'female'], kept[2]), 0) - 1, NULL) AS sex,
        kept[3]::DOUBLE AS age, kept[4]::DOUBLE AS n_siblings_spouses, kept[5]::DOUBLE AS parch,
        kept[6]::DOUBLE AS fare,
        if(status = 'ok', coalesce(list_position(['First', 'Second', 'Third'], kept[7]), 0) - 1,
            NULL) AS ticket_class,
        kept[8] AS deck, kept[9] AS embark_town, kept[10] AS alone
    FROM statuses
)"""

NETWORK_SCORES = """
inputs AS (
    SELECT variant, layers, passenger_id, survived, [
        coalesce(list_position(categories.sex, sex), 0) - 1, age, n_siblings_spouses, parch, fare,
        coalesce(list_position(categories.ticket_class, ticket_class), 0) - 1,
        coalesce(list_position(categories.deck, deck), 0) - 1,
        coalesce(list_position(categories.embark_town, embark_town), 0) - 1,
        coalesce(list_position(categories.alone, alone), 0) - 1
    ]::DOUBLE[] AS x,
    coalesce(NOT isnan(age + n_siblings_spouses + parch + fare), false) AS is_whole
    FROM passengers_eval JOIN saved_networks ON true
),
first_layer AS (
    SELECT * REPLACE ([
        greatest(0, layers[1].biases[unit]
            + list_dot_product(layers[1].weights[unit], [coalesce(v, 0) FOR v IN x]))
        FOR unit IN range(1, 11)
    ] AS x) FROM inputs
),
second_layer AS (
    SELECT * REPLACE ([
        greatest(0, layers[2].biases[unit] + list_dot_product(layers[2].weights[unit], x))
        FOR unit IN range(1, 11)
    ] AS x) FROM first_layer
),
scores AS (
    SELECT variant, passenger_id, survived, CASE WHEN is_whole
        THEN 1 / (1 + exp(-layers[3].biases[1] - list_dot_product(layers[3].weights[1], x)))
        END AS probability
    FROM second_layer
)"""

PASSENGER_CSV_POSITIONAL = f"WITH {VALIDATED_PASSENGERS} SELECT * FROM validated"

PASSENGER_HISTOGRAMS = f"""
WITH {VALIDATED_PASSENGERS},
cells AS (
    SELECT survived AS label,
        unnest(['sex', 'ticket_class', 'survived', 'age', 'n_siblings_spouses', 'parch', 'fare'])
            AS feature,
        unnest([nullif(sex, -1), nullif(ticket_class, -1), survived, age, n_siblings_spouses, parch,
            fare]) AS x
    FROM validated
),
measured AS (
    SELECT [feature, 'all'] AS variable, 'all' AS cohort, x FROM cells WHERE x IS NOT NULL
    UNION ALL
    SELECT [feature, 'by outcome'], if(label = 1, 'survived', 'not_survived'), x FROM cells
    WHERE x IS NOT NULL AND label IN (0, 1) AND feature IN ('sex', 'ticket_class')
),
{RANGED_HISTOGRAMS}
SELECT cohort, variable[1] AS feature, * EXCLUDE (variable, cohort) FROM histograms"""

_CODE_COLUMNS = ", ".join(f"""coalesce(list_position(
        (SELECT list(DISTINCT {name} ORDER BY {name}) FROM passengers_train WHERE {name} NOT NULL),
        {name}), 0) - 1 AS {name}_code""" for name in TEXT_COLUMNS)

CATEGORY_CODES = f"WITH {ALL_PASSENGERS} SELECT dataset, passenger_id, {_CODE_COLUMNS} FROM passengers"

CATEGORY_CODE_MISMATCH = f"""
WITH {ALL_PASSENGERS},
cells AS (UNPIVOT passengers ON {", ".join(TEXT_COLUMNS)} INTO NAME column_name VALUE category),
coded AS (
    SELECT dataset, column_name, category, count(*) AS row_count,
        row_number() OVER (PARTITION BY dataset, column_name ORDER BY category)::INT - 1 AS code
    FROM cells GROUP BY dataset, column_name, category
)
SELECT column_name, category,
    max(if(dataset = 'train', row_count, 0)) AS train_rows,
    max(if(dataset = 'eval', row_count, 0)) AS eval_rows,
    max(if(dataset = 'train', code, -1)) AS train_code,
    max(if(dataset = 'eval', code, -1)) AS eval_code,
    train_code = eval_code AS codes_agree
FROM coded GROUP BY column_name, category"""

_BY_CATEGORY = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS category, survived FROM passengers_train"
    for name in ONE_HOT_COLUMNS
)

SURVIVAL_BY_CATEGORY = f"""
SELECT column_name, category, count(*) FILTER (survived = 1) AS survivors,
    count(*) FILTER (survived = 0) AS victims, avg(survived) AS survival_rate
FROM ({_BY_CATEGORY}) WHERE survived IN (0, 1) GROUP BY column_name, category"""

_FIRST_SEEN = ", ".join(f"""(SELECT list({name} ORDER BY seen) FROM (
        SELECT {name}, min(passenger_id) AS seen FROM passengers_train GROUP BY {name}
    )) AS listed_{name}""" for name in ONE_HOT_COLUMNS)
_INDICATORS = " || ".join(
    f"[(v IS NOT DISTINCT FROM {name})::DOUBLE FOR v IN listed_{name}]"
    for name in ONE_HOT_COLUMNS
)

ONE_HOT_FEATURES = f"""
WITH {ALL_PASSENGERS},
encoded AS (SELECT *, {_INDICATORS} AS indicators FROM (SELECT *, {_FIRST_SEEN} FROM passengers))
SELECT dataset, passenger_id,
    indicators || [if(isnan(age), NULL, age), if(isnan(fare), NULL, fare)] AS features,
    (7 - list_sum(indicators))::INT AS unseen_columns
FROM encoded"""

NETWORK_PREDICTIONS = f"""
WITH {NETWORK_SCORES}
SELECT variant, passenger_id, probability,
    printf('%.2f%%', 100 * probability) AS predicted_survival,
    CASE survived WHEN 1 THEN 'SURVIVED' WHEN 0 THEN 'DIED' END AS actual_outcome
FROM scores"""

NETWORK_EVALUATION = f"""
WITH {NETWORK_SCORES},
usable AS (
    SELECT *, least(greatest(probability, 1e-7), 1 - 1e-7) AS clipped FROM scores
    WHERE survived IN (0, 1) AND probability IS NOT NULL
)
SELECT variant, count(survived) AS eval_rows,
    avg(-ln(if(survived = 1, clipped, 1 - clipped))) AS log_loss,
    avg(((probability > 0.5)::INT = survived)::INT) AS accuracy,
    greatest(avg(survived), 1 - avg(survived)) AS baseline_accuracy
FROM saved_networks LEFT JOIN usable USING (variant) GROUP BY variant"""

NETWORK_CALIBRATION = f"""
WITH {NETWORK_SCORES}
SELECT variant, least(9, floor(10 * probability))::INT AS bin, count(*) AS passengers,
    avg(probability) AS predicted_rate, avg(survived) AS actual_rate
FROM scores WHERE survived IN (0, 1) AND probability IS NOT NULL GROUP BY ALL"""
