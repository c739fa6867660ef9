"""Streaming retail jobs that handle late and out-of-order invoice lines and exports.

State is held in Spark's streaming aggregations, which pre-aggregate rows before the shuffle. Each
micro-batch writes the table version matching its batch ID and reads only earlier versions, so
replaying a batch after a failure is idempotent.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    min_by,
    size,
    struct,
    when,
)

from tallyfold.catalog import job
from tallyfold.functions.months import DEFAULT_PERIODS, ChurnPeriods
from tallyfold.functions.values import gross_value, has_no_missing_values, sum_or_zero
from tallyfold.operators.records import BAD_ENCODING, BAD_NUMBER, MALFORMED, OK
from tallyfold.operators.versions import latest_per_key
from tallyfold.operators.words import running_word_counts
from tallyfold.plans.retail.churn import has_churned, in_period, aggregate_invoices
from tallyfold.plans.retail.ingest import validate_exports
from tallyfold.plans.retail.lines import clean_lines
from tallyfold.plans.retail.spend import spend_by_country_month
from tallyfold.session import cached
from tallyfold.sources.keyed_table import KeyedTable
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import (
    LINE_COLUMNS,
    RETAIL_CSV,
    RETAIL_LINES,
    RETAIL_RESENDS,
)
from tallyfold.sources.tables import Inputs, get_csv_format
from tallyfold.streaming.runner import (
    FILES_PER_BATCH,
    to_raw_records,
    upsert_streaming_aggregate,
    open_result_table,
    estimate_max_batch_bytes,
    read_table_stream,
    run_stream,
)

LOAD_REPORT_SCHEMA = (
    "file_name string, accepted bigint, malformed bigint, bad_number bigint, complete bigint, "
    "gross_value double"
)
CHURN_SCHEMA = (
    "customer_id bigint, first_invoices bigint, second_invoices bigint, "
    "in_first boolean, in_second boolean, churned boolean"
)
FAVOURITES_SCHEMA = (
    "customer_id bigint, word string, occurrences bigint, total_words bigint, "
    "first_seen decimal(38,0)"
)
# Target input size, in bytes of text, per word-count task and per state partition.
WORD_TASK_BYTES = 16 << 20
WORD_STATE_BYTES = 64 << 20


@job
def stream_country_month_spend(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally aggregate gross spend by country and month."""
    out = JobOutput(spark, output, "stream_country_month_spend")
    spend = spend_by_country_month(
        _read_clean_lines_stream(spark, inputs, files_per_batch)
    )
    table = open_result_table(out, "country_month_spend", spend, "country", "month")
    return upsert_streaming_aggregate(spend, table, out, every)


@job
def stream_invoice_totals(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running invoice totals, taking customer and month from the lowest ``line_no``."""
    out = JobOutput(spark, output, "stream_invoice_totals")
    totals = (
        _read_clean_lines_stream(spark, inputs, files_per_batch)
        .groupBy("invoice")
        .agg(
            F.min("line_no").alias("first_line_no"),
            min_by("customer_id", "line_no").alias("customer_id"),
            min_by("month", "line_no").alias("month"),
            count("*").alias("line_count"),
            F.sum("value_m").alias("value_m"),
        )
    )
    return upsert_streaming_aggregate(
        totals, open_result_table(out, "invoice_totals", totals, "invoice"), out, every
    )


@job
def stream_resend_upsert(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest version of each re-sent line, along with its version count.

    The state for each line is its latest version and the set of distinct export numbers, so
    duplicates within an export do not grow the state.
    """
    out = JobOutput(spark, output, "stream_resend_upsert")
    resends = read_table_stream(spark, inputs, RETAIL_RESENDS, files_per_batch)
    version_count = size(collect_set("export_no")).cast("bigint")
    latest = latest_per_key(
        resends, ["line_no"], "export_no", versions=version_count
    ).select("line_no", "export_no", "versions", *LINE_COLUMNS)
    return upsert_streaming_aggregate(
        latest, open_result_table(out, "resent_lines", latest, "line_no"), out, every
    )


@job
def stream_customer_churn(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    periods: ChurnPeriods = DEFAULT_PERIODS,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each customer's churn status.

    A late-arriving first line can reassign an invoice to another customer or period. Each customer
    therefore stores an invoice count per period, and a changed invoice is retracted from the counts
    before it is re-added. The counts depend on ``periods``, so changing the periods requires a new
    output directory.
    """
    out = JobOutput(spark, output, "stream_customer_churn")
    invoices = aggregate_invoices(
        _read_clean_lines_stream(spark, inputs, files_per_batch)
    ).select(
        "invoice",
        "customer_id",
        in_period(periods.first).cast("bigint").alias("first_invoices"),
        in_period(periods.second).cast("bigint").alias("second_invoices"),
    )
    count_cols = ["first_invoices", "second_invoices"]
    invoice_table = open_result_table(out, "invoices", invoices, "invoice")
    customer_table = KeyedTable(
        spark,
        out.path("customer_churn"),
        CHURN_SCHEMA,
        ["customer_id"],
        removed_when="NOT (in_first OR in_second)",
    )

    def upsert_batch(batch: DataFrame, number: int) -> None:
        changed = invoice_table.upsert(batch, number)
        retractions = invoice_table.stored_for(changed, before=number).withColumns(
            {name: -col(name) for name in count_cols}
        )
        deltas = (
            changed.unionByName(retractions)
            .groupBy("customer_id")
            .agg(*_sums(count_cols))
        )
        customers = _add_stored_totals(deltas, customer_table, number).withColumns(
            {
                "in_first": col("first_invoices") > 0,
                "in_second": col("second_invoices") > 0,
            }
        )
        customer_table.upsert(customers.withColumn("churned", has_churned()), number)

    run_stream(
        invoices.writeStream.outputMode("update").foreachBatch(upsert_batch), out, every
    )
    return customer_table.read().drop(*count_cols)


@job
def stream_favourite_words(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each customer's most frequent product word; tie-breaking ignores arrival order.

    Counts only increase, so the new top word is either the stored one or a word in the current
    batch. The state holds a count per customer and word, with the customer's total word count
    stored under the empty string.
    """
    out = JobOutput(spark, output, "stream_favourite_words")
    batch_bytes = estimate_max_batch_bytes(spark, inputs, RETAIL_LINES, files_per_batch)
    required_tasks = math.ceil(batch_bytes / WORD_TASK_BYTES)
    num_tasks = (
        required_tasks
        if required_tasks > spark.sparkContext.defaultParallelism
        else None
    )
    lines = _read_clean_lines_stream(
        spark, inputs, files_per_batch, spread=not num_tasks
    )
    word_counts = running_word_counts(
        lines, "customer_id", "description", "line_no", num_tasks
    )
    table = KeyedTable(
        spark, out.path("favourite_words"), FAVOURITES_SCHEMA, ["customer_id"]
    )

    def upsert_batch(batch: DataFrame, number: int) -> None:
        is_word = col("word") != ""
        candidates = batch.select(
            "customer_id",
            when(is_word, col("word")).alias("word"),
            when(is_word, col("occurrences")).otherwise(0).alias("occurrences"),
            col("occurrences").alias("total_words"),
            "first_seen",
        )
        with cached(_select_top_words(candidates)) as batch_top_words:
            combined = batch_top_words.unionByName(
                table.stored_for(batch_top_words, before=number)
            )
            table.upsert(_select_top_words(combined), number)

    writer = word_counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(
        writer, out, every, min_partitions=math.ceil(batch_bytes / WORD_STATE_BYTES)
    )
    return table.read().drop("first_seen")


@job
def stream_csv_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest incoming export records exactly once and maintain a load report per export file.

    Each batch writes ``records/batch=<number>``, containing the same typed table and quarantine as
    ``retail_csv_ingest``. The report is computed from those files, so it always matches them.
    Undecodable lines are reported as malformed.
    """
    out = JobOutput(spark, output, "stream_csv_ingest")
    report_table = KeyedTable(
        spark, out.path("load_report"), LOAD_REPORT_SCHEMA, ["file_name"]
    )

    def ingest_batch(batch: DataFrame, number: int) -> None:
        raw_records = to_raw_records(batch, number)
        validated = validate_exports(raw_records, get_csv_format(inputs).encoding)
        records = out.table(f"records/batch={number}", validated, ["outcome"])
        headers = raw_records.filter(col("record_no") == 0).select("file_name")
        counts = _aggregate_load_counts(
            records.unionByName(headers, allowMissingColumns=True)
        )
        report_table.upsert(_add_stored_totals(counts, report_table, number), number)

    raw_stream = read_table_stream(
        spark, inputs, RETAIL_CSV, files_per_batch, spread=True
    )
    run_stream(raw_stream.writeStream.foreachBatch(ingest_batch), out, every)
    return report_table.read()


def _read_clean_lines_stream(
    spark: SparkSession, inputs: Inputs, files_per_batch: int, spread: bool = False
) -> DataFrame:
    return clean_lines(
        read_table_stream(spark, inputs, RETAIL_LINES, files_per_batch, spread=spread)
    )


def _sums(columns: list[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _add_stored_totals(deltas: DataFrame, table: KeyedTable, number: int) -> DataFrame:
    """Add a batch's deltas to the totals stored for the same keys before that batch."""
    stored = table.stored_for(deltas, before=number).select(*deltas.columns)
    sum_exprs = _sums([name for name in deltas.columns if name not in table.keys])
    return deltas.unionByName(stored).groupBy(*table.keys).agg(*sum_exprs)


def _select_top_words(candidates: DataFrame) -> DataFrame:
    top_word = F.min(
        struct((-col("occurrences")).alias("rarity"), "first_seen", "word")
    )
    return candidates.groupBy("customer_id").agg(
        top_word["word"].alias("word"),
        F.max("occurrences").alias("occurrences"),
        F.max("total_words").alias("total_words"),
        top_word["first_seen"].alias("first_seen"),
    )


def _aggregate_load_counts(records: DataFrame) -> DataFrame:
    status = col("status")
    is_complete = has_no_missing_values(LINE_COLUMNS)
    line_value = when(is_complete, gross_value(col("price"), col("quantity")))
    return records.groupBy("file_name").agg(
        count_if(status == OK).alias("accepted"),
        count_if(status.isin(MALFORMED, BAD_ENCODING)).alias("malformed"),
        count_if(status == BAD_NUMBER).alias("bad_number"),
        count_if(is_complete).alias("complete"),
        sum_or_zero(line_value).alias("gross_value"),
    )
