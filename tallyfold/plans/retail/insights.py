"""End-to-end customer analytics job, from raw CSV exports to output tables."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, min_by, when

from tallyfold.catalog import job
from tallyfold.functions.months import DEFAULT_PERIODS, ChurnPeriods
from tallyfold.functions.values import sum_or_zero
from tallyfold.operators.records import ACCEPTED
from tallyfold.plans.retail import spend
from tallyfold.plans.retail.churn import write_churn
from tallyfold.plans.retail.ingest import accepted_lines, ingest_exports
from tallyfold.plans.retail.lines import clean_lines
from tallyfold.plans.retail.personas import find_top_word_per_customer, rank_personas
from tallyfold.session import run_concurrently
from tallyfold.small_tables import create_literal_table
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import ddl
from tallyfold.sources.tables import Inputs

HEADLINE_COLUMNS = {
    "accepted_lines": "bigint",
    "rejected_lines": "bigint",
    "complete_lines": "bigint",
    "invoices": "bigint",
    "customers": "bigint",
    "gross_value": "double",
    "first_period_customers": "bigint",
    "second_period_customers": "bigint",
    "churned_customers": "bigint",
    "top_persona": "string",
}


@job
def customer_insights_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    periods: ChurnPeriods = DEFAULT_PERIODS,
) -> DataFrame:
    """Run the customer analysis on raw CSV exports and return one row of summary metrics.

    The exports are parsed once into accepted and quarantined records. From the accepted records,
    the job writes the spend report and its chart tables, the personas and the churn status. A rerun
    overwrites all outputs.
    """
    out = JobOutput(spark, output, "customer_insights_job")
    records = ingest_exports(spark, inputs, out)
    lines = clean_lines(accepted_lines(records))
    metric_rows = run_concurrently(
        spark,
        lambda: _count_records(records),
        lambda: _write_spend(lines, out),
        lambda: _write_personas(lines, out),
        lambda: write_churn(lines, periods, out)[1].first(),
    )
    metrics = {
        name: value for row in metric_rows for name, value in row.asDict().items()
    }
    summary_row = [metrics[name] for name in HEADLINE_COLUMNS]
    return out.report(
        "headline", create_literal_table(spark, [summary_row], ddl(HEADLINE_COLUMNS))
    )


def _count_records(records: DataFrame) -> Row:
    is_accepted = col("outcome") == ACCEPTED
    return records.agg(
        count_if(is_accepted).alias("accepted_lines"),
        count_if(~is_accepted).alias("rejected_lines"),
    ).first()


def _write_spend(lines: DataFrame, out: JobOutput) -> Row:
    report = out.table("retail_report", spend.summarise_spend(lines), ["level"])
    level = col("level")
    totals = report.agg(
        sum_or_zero(when(level == "country", col("line_count"))).alias(
            "complete_lines"
        ),
        count_if(level == "invoice").alias("invoices"),
        count_if(level == "customer").alias("customers"),
        sum_or_zero(when(level == "country", col("sum_value"))).alias("gross_value"),
    )
    totals_row, *_ = run_concurrently(
        out.spark,
        totals.first,
        lambda: out.table(
            "customer_activity_summary", spend.summarise_customer_activity(report)
        ),
        lambda: out.table(
            "retail_spend_histograms", spend.compute_spend_histograms(report)
        ),
        lambda: out.table("retail_bar_series", spend.build_bar_series(report)),
        lambda: out.table("retail_bubble_grid", spend.build_bubble_grid(report)),
    )
    return totals_row


def _write_personas(lines: DataFrame, out: JobOutput) -> Row:
    top_words = out.table("favourite_words", find_top_word_per_customer(lines))
    personas = out.table("customer_personas", rank_personas(top_words))
    return personas.agg(min_by("word", "persona_rank").alias("top_persona")).first()
