"""DuckDB reference queries for testing the streaming results after all input is processed.

Streaming jobs whose final result matches a batch job reuse that job's SQL.
"""

from tallyfold.plans.retail.sql import (
    CLEAN_LINES,
    INVOICES,
    VALIDATED_EXPORTS,
    PERSONAS,
)

INVOICE_TOTALS = f"""
WITH {INVOICES}
SELECT invoice, first_line_no, customer_id, month, line_count, value_m FROM invoices"""

FAVOURITE_WORDS = f"""
WITH {CLEAN_LINES}, {PERSONAS}
SELECT customer_id, max(word) FILTER (word_rank = 1) AS word,
    coalesce(max(occurrences), 0) AS occurrences,
    coalesce(sum(occurrences), 0)::BIGINT AS total_words
FROM (SELECT DISTINCT customer_id FROM lines) LEFT JOIN ranked USING (customer_id)
GROUP BY customer_id"""

LATEST_RESENDS = """
SELECT line_no, export_no, count(DISTINCT export_no) OVER (PARTITION BY line_no) AS versions,
    * EXCLUDE (line_no, export_no)
FROM retail_resends
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY export_no DESC) = 1"""

LOAD_REPORT = f"""
WITH {VALIDATED_EXPORTS},
complete AS (
    SELECT record_id, abs(price) * abs(quantity) AS value_m
    FROM validated WHERE COLUMNS(*) IS NOT NULL
)
SELECT file_name, count(*) FILTER (status = 'ok') AS accepted,
    count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status = 'bad_number') AS bad_number,
    count(value_m) AS complete, coalesce(sum(value_m), 0) AS gross_value
FROM (SELECT DISTINCT file_name FROM retail_csv)
LEFT JOIN validated USING (file_name) LEFT JOIN complete USING (record_id)
GROUP BY file_name"""
