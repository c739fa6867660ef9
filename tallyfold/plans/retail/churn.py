"""Churn analysis: customers who purchased in the first period but not in the second.

Lines are first aggregated to invoices. An invoice takes its customer and month from its first
complete line, so an inconsistent later line never reassigns it. Refunds count as invoices.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    try_divide,
    when,
)

from tallyfold.catalog import job
from tallyfold.functions.months import (
    DEFAULT_PERIODS,
    Period,
    ChurnPeriods,
    month_index,
    format_month,
    month_number,
    month_start,
    year_number,
)
from tallyfold.functions.values import sum_or_zero
from tallyfold.operators.grouping import aggregate_grouping_sets, with_group_flags
from tallyfold.plans.retail.lines import read_clean_lines
from tallyfold.session import checkpoint_dataframe, run_concurrently
from tallyfold.small_tables import create_literal_table
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import LABELLED_INVOICES
from tallyfold.sources.tables import Inputs


def aggregate_invoices(lines: DataFrame) -> DataFrame:
    """Aggregate clean lines to ``invoice``, ``customer_id``, ``month_index`` and ``value_m``."""
    return lines.groupBy("invoice").agg(
        min_by("customer_id", "line_no").alias("customer_id"),
        min_by(month_index(col("month")), "line_no").alias("month_index"),
        F.sum("value_m").alias("value_m"),
    )


def in_period(period: Period) -> Column:
    """Return whether an invoice's ``month_index`` falls within the period."""
    return period.holds(col("month_index"))


def has_churned() -> Column:
    """Return whether a customer has churned, based on ``in_first`` and ``in_second``."""
    return col("in_first") & ~col("in_second")


def compute_churn_status(
    invoices: DataFrame, periods: ChurnPeriods, /, **aggregates: Column
) -> DataFrame:
    """Compute ``in_first``, ``in_second`` and ``churned`` per customer active in either period.

    Additional ``aggregates`` are computed over the customer's invoices within the two periods.
    """
    in_first = in_period(periods.first)
    in_second = in_period(periods.second)
    return (
        invoices.filter(in_first | in_second)
        .groupBy("customer_id")
        .agg(
            bool_or(in_first).alias("in_first"),
            bool_or(in_second).alias("in_second"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .withColumn("churned", has_churned())
    )


def summarise_customers(lines: DataFrame, periods: ChurnPeriods) -> DataFrame:
    """Compute invoice-level and line-level metrics per customer in one scan, without a join.

    The churn flags, ``invoices`` and ``invoice_value`` use the invoices in the two periods.
    ``line_count`` and ``line_value`` use all of the customer's lines, and ``country`` the first one.
    The two levels can disagree because a line's customer may differ from its invoice's customer.
    """
    keyed_lines = lines.withColumns(
        {"named_customer": col("customer_id"), "month_index": month_index(col("month"))}
    )
    aggregated = aggregate_grouping_sets(
        keyed_lines,
        {"invoice": ["invoice"], "own_lines": ["named_customer", "country"]},
        customer_id=min_by("customer_id", "line_no"),
        month_index=min_by("month_index", "line_no"),
        line_no=F.min("line_no"),
        line_count=count("*"),
        value_m=F.sum("value_m"),
    )
    is_line_level = col("level") == "own_lines"
    in_first, in_second = (
        ~is_line_level & in_period(p) for p in (periods.first, periods.second)
    )
    customers = aggregated.groupBy("customer_id").agg(
        bool_or(in_first).alias("in_first"),
        bool_or(in_second).alias("in_second"),
        count_if(in_first | in_second).alias("invoices"),
        F.sum(when(in_first | in_second, col("value_m"))).alias("invoice_value"),
        F.sum(when(is_line_level, col("line_count"))).alias("line_count"),
        F.sum(when(is_line_level, col("value_m"))).alias("line_value"),
        min_by("country", when(is_line_level, col("line_no"))).alias("country"),
    )
    return customers.withColumn("churned", has_churned())


def with_churn_flag(invoices: DataFrame, periods: ChurnPeriods) -> DataFrame:
    """Add the customer's ``churned`` flag to every invoice, including those outside the periods."""
    flagged = with_group_flags(
        checkpoint_dataframe(invoices),
        "customer_id",
        "invoice",
        in_first=in_period(periods.first),
        in_second=in_period(periods.second),
    )
    return flagged.select(*invoices.columns, has_churned().alias("churned"))


def write_churn(
    lines: DataFrame, periods: ChurnPeriods, out: JobOutput
) -> tuple[DataFrame, DataFrame]:
    """Write the churn status table and churned customer list; return the status and counts."""
    status = out.table(
        "customer_churn", compute_churn_status(aggregate_invoices(lines), periods)
    )
    counts = status.agg(
        count_if("in_first").alias("first_period_customers"),
        count_if("in_second").alias("second_period_customers"),
        count_if("churned").alias("churned_customers"),
    )
    counts_report, _ = run_concurrently(
        out.spark,
        lambda: out.report("churn_counts", counts),
        lambda: out.csv(
            "churned_customers", status.filter("churned").select("customer_id")
        ),
    )
    return status, counts_report


@job
def customer_churn(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    periods: ChurnPeriods = DEFAULT_PERIODS,
) -> DataFrame:
    """Flag the customers who purchased in the first period but not in the second.

    Writes the list of churned customers and reports the customer count for each period.
    """
    out = JobOutput(spark, output, "customer_churn")
    status, _ = write_churn(read_clean_lines(spark, inputs), periods, out)
    return status


@job
def period_invoices(
    spark: SparkSession, inputs: Inputs, *, periods: ChurnPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Select the invoices in either period, with numeric month, year and period columns."""
    period_no = when(in_period(periods.first), 1).when(in_period(periods.second), 2)
    return (
        aggregate_invoices(read_clean_lines(spark, inputs))
        .filter(period_no.isNotNull())
        .select(
            "invoice",
            "customer_id",
            month_number(col("month_index")).alias("month_no"),
            year_number(col("month_index")).alias("year_no"),
            period_no.alias("period_no"),
        )
    )


@job
def lapsed_customer_invoices(
    spark: SparkSession, inputs: Inputs, *, periods: ChurnPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """List the first-period invoices of churned customers to show the revenue lost to churn."""
    invoices = with_churn_flag(
        aggregate_invoices(read_clean_lines(spark, inputs)), periods
    )
    return invoices.filter(col("churned") & in_period(periods.first)).select(
        "invoice",
        "customer_id",
        format_month(col("month_index")).alias("month"),
        "value_m",
    )


@job
def churn_training_table(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    periods: ChurnPeriods = DEFAULT_PERIODS,
) -> DataFrame:
    """Label each invoice with its customer's churn status and write the training data as CSV."""
    out = JobOutput(spark, output, "churn_training_table")
    labelled = with_churn_flag(
        aggregate_invoices(read_clean_lines(spark, inputs)), periods
    ).select(
        "invoice",
        "value_m",
        month_number(col("month_index")).alias("invoice_month"),
        "customer_id",
        col("churned").cast("int").alias("churn"),
    )
    out.csv("labelled_invoices", labelled, LABELLED_INVOICES.headers)
    return labelled


@job
def churn_profile(
    spark: SparkSession, inputs: Inputs, *, periods: ChurnPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Aggregate customer counts and spend by country and status (churned, retained or new).

    A customer's country is taken from their first complete line.
    """
    customers = summarise_customers(read_clean_lines(spark, inputs), periods)
    status = (
        when(col("churned"), "churned")
        .when(col("in_first"), "retained")
        .otherwise("new")
    )
    return (
        customers.filter(col("invoices") > 0)
        .groupBy("country", status.alias("status"))
        .agg(
            count("*").alias("customers"),
            F.sum("invoices").alias("invoices"),
            F.sum("invoice_value").alias("gross_value"),
            avg("invoice_value").alias("value_per_customer"),
        )
    )


@job
def churn_by_cutoff(
    spark: SparkSession, inputs: Inputs, *, periods: ChurnPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute churn for every monthly cutoff between the start and the end of the two periods.

    This shows how sensitive the churn rate is to the cutoff. A customer's first and last active
    months determine their status at every cutoff, so customers are pre-aggregated by that pair
    before the cutoffs are exploded.
    """
    span = Period(periods.first.start, periods.second.end)
    activity_range_counts = (
        aggregate_invoices(read_clean_lines(spark, inputs))
        .filter(in_period(span))
        .groupBy("customer_id")
        .agg(F.min("month_index").alias("first"), F.max("month_index").alias("last"))
        .groupBy("first", "last")
        .count()
    )
    zero_count_row = create_literal_table(
        spark, [(span.start, span.end, 0)], "first int, last int, count bigint"
    )
    cutoffs = explode(sequence(lit(span.start + 1), lit(span.end)))
    active_before = col("first") < col("cutoff")
    active_after = col("last") >= col("cutoff")
    counts = (
        activity_range_counts.unionByName(zero_count_row)
        .withColumn("cutoff", cutoffs)
        .groupBy("cutoff")
        .agg(
            sum_or_zero(when(active_before, col("count"))).alias("customers_before"),
            sum_or_zero(when(active_after, col("count"))).alias("customers_after"),
            sum_or_zero(when(active_before & ~active_after, col("count"))).alias(
                "churned"
            ),
        )
    )
    return counts.withColumns(
        {
            "cutoff": month_start(col("cutoff")),
            "churn_rate": try_divide("churned", "customers_before"),
        }
    )


@job
def churned_customers(
    spark: SparkSession, inputs: Inputs, *, periods: ChurnPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """List churned customers with their last active month and spend, for win-back campaigns."""
    customers = compute_churn_status(
        aggregate_invoices(read_clean_lines(spark, inputs)),
        periods,
        last_month=month_start(F.max("month_index")),
        invoices=count("*"),
        gross_value=F.sum("value_m"),
    )
    return customers.filter("churned").select(
        "customer_id", "last_month", "invoices", "gross_value"
    )


@job
def cohort_retention(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    This shows when customers churn without having to choose periods. Months in which a cohort has
    no purchases are omitted. Each customer's window partition has at most one row per month.
    """
    customer_months = aggregate_invoices(read_clean_lines(spark, inputs)).select(
        "customer_id", "month_index"
    )
    first_month = F.min("month_index").over(Window.partitionBy("customer_id"))
    cohort_counts = (
        customer_months.dropna()
        .distinct()
        .withColumn("cohort", first_month)
        .groupBy("cohort", (col("month_index") - col("cohort")).alias("months_later"))
        .agg(count("*").alias("customers"))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return cohort_counts.select(
        month_start(col("cohort")).alias("first_month"),
        "months_later",
        "customers",
        (col("customers") / cohort_size).alias("retention"),
    )
