"""The exact retail results restated in plain DuckDB SQL, over views named like the tables.

They say what each job computes without any concern for scale, and the tests compare the two.
"""

CLEAN_LINES = """
lines AS (
    SELECT *,
        substr(invoice_date, 4, greatest(length(invoice_date) - 9, 0)) AS month,
        abs(price) * abs(quantity::DOUBLE) AS value_m
    FROM retail_lines
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price)
)"""

INVOICES = f"""{CLEAN_LINES},
first_lines AS (
    SELECT invoice, customer_id, month, line_no AS first_line_no,
        count(*) OVER (PARTITION BY invoice) AS line_count,
        sum(value_m) OVER (PARTITION BY invoice) AS value_m,
        CASE WHEN regexp_full_match(month, '(0[1-9]|1[0-2])/[0-9]{{4}}')
            THEN make_date(month[4:7]::INT, month[1:2]::INT, 1) END AS month_start
    FROM lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY invoice)
),
invoices AS (
    SELECT *, CASE
        WHEN month_start BETWEEN DATE '2010-01-01' AND DATE '2011-05-01' THEN 1
        WHEN month_start BETWEEN DATE '2011-06-01' AND DATE '2011-12-01' THEN 2 END AS period_no
    FROM first_lines
),
churn AS (
    SELECT customer_id, min(period_no) = 1 AS in_first, max(period_no) = 2 AS in_second,
        max(period_no) = 1 AS churned
    FROM invoices WHERE period_no IS NOT NULL GROUP BY customer_id
)"""

WORDS = r"""
split AS (
    SELECT customer_id, line_no, regexp_extract_all(description, '[^\t-\r\x{85}\pZ]+') AS found
    FROM lines
),
words AS (
    SELECT customer_id, line_no, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM split
)"""

RANKED_WORDS = """
ranked AS (
    SELECT customer_id, word, count(*) AS occurrences,
        row_number() OVER (
            PARTITION BY customer_id ORDER BY count(*) DESC, min([line_no, place])
        )::INT AS word_rank
    FROM words WHERE {kept} GROUP BY customer_id, word
),
personas AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, min(customer_id))::INT AS persona_rank,
        word, count(*) AS customers
    FROM ranked WHERE word_rank = 1 GROUP BY word
)"""
PERSONAS = f"{WORDS}, {RANKED_WORDS.format(kept='true')}"

SUMMARIES = f"""{CLEAN_LINES},
keyed AS (
    SELECT 'invoice' AS level, invoice AS key_1, '' AS key_2, price, value_m FROM lines
    UNION ALL SELECT 'customer', customer_id::VARCHAR, '', price, value_m FROM lines
    UNION ALL SELECT 'country', country, '', price, value_m FROM lines
    UNION ALL SELECT 'month', month, '', price, value_m FROM lines
    UNION ALL SELECT 'country_month', country, month, price, value_m FROM lines
),
summaries AS (
    SELECT level, key_1, key_2, count(*) AS line_count, sum(price) AS sum_price,
        avg(price) AS mean_price, sum(value_m) AS sum_value, avg(value_m) AS mean_value
    FROM keyed GROUP BY ALL
),
metrics AS (
    UNPIVOT (SELECT * REPLACE (line_count::DOUBLE AS line_count) FROM summaries)
    ON line_count, sum_price, mean_price, sum_value, mean_value INTO NAME metric VALUE figure
)"""

# Splits a table's ``raw_line`` into unquoted ``fields``; they are null if a quote is misplaced.
CSV_FIELDS = """
fielded AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM {table}
)"""

VALIDATED_EXPORTS = f"""{CSV_FIELDS.format(table="retail_csv")},
statuses AS (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM 8 THEN 'malformed'
        WHEN regexp_full_match(fields[4], '(-?[0-9]{{1,18}})?')
            AND regexp_full_match(fields[6], '(-?[0-9]{{1,18}}([.][0-9]+)?)?')
            AND regexp_full_match(fields[7], '(-?[0-9]{{1,18}}([.]0)?)?') THEN 'ok'
        ELSE 'bad_number' END AS status,
        CASE WHEN status = 'ok' THEN [nullif(field, '') FOR field IN fields] END AS kept
    FROM fielded WHERE record_no > 0
),
validated AS (
    SELECT file_name, record_id, status, kept[1] AS invoice, kept[2] AS stock_code,
        kept[3] AS description, kept[4]::BIGINT AS quantity, kept[5] AS invoice_date,
        kept[6]::DOUBLE AS price, replace(kept[7], '.0', '')::BIGINT AS customer_id,
        kept[8] AS country
    FROM statuses
)"""

FIRST_LINES_PREVIEW = """
SELECT *, substr(invoice_date, 4, greatest(length(invoice_date) - 9, 0)) AS month
FROM retail_lines ORDER BY line_no LIMIT 5"""

MISSING_VALUE_REPORT = """
WITH flagged AS (
    SELECT [invoice IS NULL, stock_code IS NULL, description IS NULL, quantity IS NULL,
        invoice_date IS NULL, coalesce(isnan(price), true), customer_id IS NULL,
        country IS NULL]::INT[] AS missing
    FROM retail_lines
),
listed(column_no, column_name, data_type) AS (VALUES
    (1, 'invoice', 'string'), (2, 'stock_code', 'string'), (3, 'description', 'string'),
    (4, 'quantity', 'bigint'), (5, 'invoice_date', 'string'), (6, 'price', 'double'),
    (7, 'customer_id', 'bigint'), (8, 'country', 'string')
)
SELECT column_no, column_name, data_type,
    count(*) FILTER (missing[column_no] = 1) AS missing_rows,
    count(*) FILTER (missing[column_no] = 1 AND list_sum(missing) = 1) AS sole_missing_rows,
    count(missing) AS total_rows,
    count(*) FILTER (list_sum(missing) = 0) AS complete_rows
FROM listed LEFT JOIN flagged ON true GROUP BY ALL"""

INVOICE_HEADERS = """
SELECT invoice,
    first(invoice_date ORDER BY line_no) FILTER (invoice_date IS NOT NULL) AS invoice_date,
    first(customer_id ORDER BY line_no) FILTER (customer_id IS NOT NULL) AS customer_id,
    count(*) AS line_count
FROM retail_lines WHERE invoice IS NOT NULL GROUP BY invoice"""

CLEAN_LINES_EXPORT = f"WITH {CLEAN_LINES} SELECT * FROM lines"

COUNTRY_MONTH_SPEND = f"""
WITH {CLEAN_LINES}
SELECT country, month, count(*) AS line_count, sum(value_m) AS sum_value,
    avg(value_m) AS mean_value
FROM lines GROUP BY country, month"""

COUNTRY_DISTINCT_COUNTS = f"""
WITH {CLEAN_LINES}
SELECT country, count(*) AS line_count, count(DISTINCT invoice) AS invoices,
    count(DISTINCT customer_id) AS customers
FROM lines GROUP BY country"""

RETAIL_REPORT = f"WITH {SUMMARIES} SELECT * FROM summaries"

CUSTOMER_ACTIVITY_SUMMARY = f"""
WITH {CLEAN_LINES}, counts AS (SELECT count(*) AS n FROM lines GROUP BY customer_id)
SELECT count(*) AS customers, avg(n) AS mean_lines, stddev_samp(n) AS std_lines,
    min(n) AS min_lines, quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50,
    quantile_cont(n, 0.75) AS q75, max(n) AS max_lines
FROM counts"""

RETAIL_SPEND_HISTOGRAMS = f"""
WITH {SUMMARIES},
binned AS (
    SELECT level, metric, least(49, floor(round(figure, 6) / 3))::INT AS bin, figure
    FROM metrics WHERE round(figure, 6) BETWEEN 0 AND 150
),
grid AS (
    SELECT *, unnest(range(50))::INT AS bin FROM (
        SELECT *, unnest(['mean_price', 'sum_price', 'mean_value', 'sum_value']) AS metric
        FROM (SELECT unnest(['invoice', 'customer']) AS level)
    )
)
SELECT level, metric, bin, bin * 3::DOUBLE AS bin_start, count(figure) AS group_count,
    count(figure) / nullif(3 * sum(count(figure)) OVER (PARTITION BY level, metric), 0) AS density
FROM grid LEFT JOIN binned USING (level, metric, bin) GROUP BY level, metric, bin"""

RETAIL_BAR_SERIES = f"""
WITH {SUMMARIES}
SELECT level AS axis, metric, key_1 AS category,
    row_number() OVER (PARTITION BY level, metric ORDER BY
        CASE WHEN level = 'month' AND regexp_full_match(key_1, '(0[1-9]|1[0-2])/[0-9]{{4}}')
            THEN key_1[4:7] END NULLS LAST, key_1)::INT AS bar_no,
    figure AS height
FROM metrics WHERE level = 'country' OR (level = 'month' AND metric = 'line_count')"""

RETAIL_BUBBLE_GRID = f"""
WITH {SUMMARIES}
SELECT metric, key_1 AS country, key_2 AS month, figure AS cell_value,
    figure * if(metric = 'line_count', 0.04, 0.0011) AS bubble_size
FROM metrics WHERE level = 'country_month' AND metric NOT IN ('sum_price', 'mean_price')"""

CUSTOMER_CHURN = f"WITH {INVOICES} SELECT * FROM churn"

PERIOD_INVOICES = f"""
WITH {INVOICES}
SELECT invoice, customer_id, month(month_start)::INT AS month_no, year(month_start)::INT AS year_no,
    period_no
FROM invoices WHERE period_no IS NOT NULL"""

LAPSED_CUSTOMER_INVOICES = f"""
WITH {INVOICES}
SELECT invoice, customer_id, month, value_m FROM invoices
WHERE period_no = 1 AND customer_id NOT IN (SELECT customer_id FROM invoices WHERE period_no = 2)"""

CHURN_TRAINING_TABLE = f"""
WITH {INVOICES}
SELECT invoice, value_m, month(month_start)::INT AS invoice_month, customer_id,
    coalesce(churned, false)::INT AS churn
FROM invoices LEFT JOIN churn USING (customer_id)"""

CHURN_PROFILE = f"""
WITH {INVOICES},
homes AS (SELECT customer_id, arg_min(country, line_no) AS country FROM lines GROUP BY customer_id)
SELECT country,
    CASE WHEN churned THEN 'churned' WHEN in_first THEN 'retained' ELSE 'new' END AS status,
    count(DISTINCT customer_id) AS customers, count(*) AS invoices, sum(value_m) AS gross_value,
    sum(value_m) / count(DISTINCT customer_id) AS value_per_customer
FROM invoices JOIN churn USING (customer_id) JOIN homes USING (customer_id)
WHERE period_no IS NOT NULL GROUP BY ALL"""

CHURN_BY_CUTOFF = f"""
WITH {INVOICES},
cutoffs AS (SELECT (DATE '2010-01-01' + to_months(n::INT))::DATE AS cutoff FROM range(1, 24) t(n)),
sides AS (
    SELECT cutoff, bool_or(month_start < cutoff) AS early, bool_or(month_start >= cutoff) AS late
    FROM cutoffs LEFT JOIN invoices ON period_no IS NOT NULL GROUP BY cutoff, customer_id
)
SELECT cutoff, count(*) FILTER (early) AS customers_before,
    count(*) FILTER (late) AS customers_after, count(*) FILTER (early AND NOT late) AS churned,
    churned / nullif(customers_before, 0) AS churn_rate
FROM sides GROUP BY cutoff"""

CHURNED_CUSTOMERS = f"""
WITH {INVOICES}
SELECT customer_id, max(month_start) AS last_month, count(*) AS invoices,
    sum(value_m) AS gross_value
FROM invoices
WHERE period_no = 1 AND customer_id NOT IN (SELECT customer_id FROM invoices WHERE period_no = 2)
GROUP BY customer_id"""

COHORT_RETENTION = f"""
WITH {INVOICES},
starts AS (SELECT customer_id, min(month_start) AS first_month FROM invoices GROUP BY customer_id),
sizes AS (SELECT first_month, count(*) AS size FROM starts GROUP BY first_month)
SELECT first_month, date_diff('month', first_month, month_start)::INT AS months_later,
    count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / max(size) AS retention
FROM invoices JOIN starts USING (customer_id) JOIN sizes USING (first_month)
WHERE month_start IS NOT NULL GROUP BY first_month, months_later"""

CUSTOMER_PERSONAS = f"""
WITH {CLEAN_LINES}, {PERSONAS}
SELECT * FROM personas WHERE persona_rank <= 15"""

PERSONAS_WITHOUT_STOP_WORDS = f"""
WITH {CLEAN_LINES}, {WORDS}, {RANKED_WORDS.format(kept="lower(word) NOT IN ('of', 'and')")}
SELECT * FROM personas WHERE persona_rank <= 15"""

CUSTOMER_TOP_WORDS = f"""
WITH {CLEAN_LINES}, {PERSONAS}
SELECT customer_id, coalesce(word_rank, 1) AS word_rank, word,
    coalesce(occurrences, 0) AS occurrences
FROM (SELECT DISTINCT customer_id FROM lines)
LEFT JOIN (SELECT * FROM ranked WHERE word_rank <= 3) USING (customer_id)"""

PERSONA_PROFILES = f"""
WITH {INVOICES}, {PERSONAS}
SELECT word, count(DISTINCT customer_id) AS customers, count(*) AS line_count,
    sum(value_m) AS gross_value,
    count(DISTINCT customer_id) FILTER (in_first) AS first_period_customers,
    count(DISTINCT customer_id) FILTER (churned) AS churned_customers,
    churned_customers / nullif(first_period_customers, 0) AS churn_rate
FROM ranked JOIN lines USING (customer_id) LEFT JOIN churn USING (customer_id)
WHERE word_rank = 1 GROUP BY word"""

CUSTOMER_DESCRIPTIONS = f"""
WITH {CLEAN_LINES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) - 1 AS place FROM lines
)
SELECT customer_id, (place // 10000 + 1)::INT AS piece_no, count(*) AS line_count,
    string_agg(description, ' ' ORDER BY line_no) AS descriptions
FROM placed GROUP BY ALL"""

TOP_DESCRIPTIONS = f"""
WITH {CLEAN_LINES}
SELECT row_number() OVER (ORDER BY count(*) DESC, min(line_no))::INT AS value_rank, description,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM lines GROUP BY description QUALIFY value_rank <= 15"""

RETAIL_CSV_INGEST = (
    f"WITH {VALIDATED_EXPORTS} SELECT * EXCLUDE (file_name) FROM validated"
)

CSV_SCHEMA_INFERENCE = f"""
WITH {CSV_FIELDS.format(table="retail_csv")},
cells AS (
    SELECT file_name, record_no, column_no, if(len(fields) = 8, fields[column_no], NULL) AS field
    FROM (SELECT *, unnest(range(1, 9))::INT AS column_no FROM fielded)
)
SELECT file_name, column_no,
    nullif(regexp_replace(max(field) FILTER (record_no = 0), '^' || chr(65279), ''), '')
        AS column_name,
    CASE
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}'))
            FILTER (record_no > 0 AND field <> '') THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}([.][0-9]+)?'))
            FILTER (record_no > 0 AND field <> '') THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (record_no > 0 AND field <> '') AS filled,
    count(*) FILTER (record_no > 0 AND field = '') AS missing
FROM cells GROUP BY file_name, column_no"""

CUSTOMER_INSIGHTS_HEADLINE = f"""
WITH {VALIDATED_EXPORTS},
retail_lines AS (
    SELECT record_id AS line_no, * EXCLUDE (file_name, record_id, status)
    FROM validated WHERE status = 'ok'
),
{INVOICES}, {PERSONAS}
SELECT (SELECT count(*) FROM validated WHERE status = 'ok') AS accepted_lines,
    (SELECT count(*) FROM validated WHERE status <> 'ok') AS rejected_lines,
    count(*) AS complete_lines, count(DISTINCT invoice) AS invoices,
    count(DISTINCT customer_id) AS customers, coalesce(sum(value_m), 0) AS gross_value,
    (SELECT count(*) FROM churn WHERE in_first) AS first_period_customers,
    (SELECT count(*) FROM churn WHERE in_second) AS second_period_customers,
    (SELECT count(*) FROM churn WHERE churned) AS churned_customers,
    (SELECT word FROM personas WHERE persona_rank = 1) AS top_persona
FROM lines"""

CURRENT_LINES = """
SELECT * FROM (SELECT * FROM retail_resends UNION ALL BY NAME SELECT * FROM retail_lines)
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY export_no DESC NULLS LAST) = 1"""

COUNTRY_MONTH_REFRESH = f"""
WITH merged AS ({CURRENT_LINES}),
stored AS ({COUNTRY_MONTH_SPEND}),
refreshed AS (
    WITH retail_lines AS (SELECT * EXCLUDE (export_no) FROM merged)
    SELECT * FROM ({COUNTRY_MONTH_SPEND})
)
SELECT country, month,
    coalesce(stored.line_count, 0) AS old_line_count,
    coalesce(stored.sum_value, 0) AS old_sum_value,
    coalesce(refreshed.line_count, 0) AS line_count, coalesce(refreshed.sum_value, 0) AS sum_value
FROM stored FULL JOIN refreshed USING (country, month)"""
