"""Customer segmentation based on word frequencies in product descriptions.

A customer's top word is the most frequent word in the descriptions of their purchases. Customers
with the same top word form a persona.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, try_divide

from tallyfold.catalog import job
from tallyfold.functions.months import DEFAULT_PERIODS, ChurnPeriods
from tallyfold.functions.text import words
from tallyfold.operators.grouping import rank_top_values
from tallyfold.operators.ordering import concat_in_order
from tallyfold.operators.sketches import approximate_top_values
from tallyfold.operators.words import (
    favourite_words,
    rank_top_words,
    count_words_by_key,
)
from tallyfold.plans.retail.churn import summarise_customers
from tallyfold.plans.retail.lines import read_clean_lines
from tallyfold.sources.output import JobOutput
from tallyfold.sources.tables import Inputs

TOP_PERSONA_COUNT = 15

# Common words that do not identify a product.
STOP_WORDS = ("of", "and")


def count_customer_words(lines: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """Count word occurrences in each customer's product descriptions."""
    return count_words_by_key(
        lines, "customer_id", "description", "line_no", stop_words
    )


def find_top_word_per_customer(
    lines: DataFrame, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's most frequent ``word``, or null for a customer with no words."""
    return favourite_words(count_customer_words(lines, stop_words), "customer_id")


def rank_personas(top_words: DataFrame, count: int = TOP_PERSONA_COUNT) -> DataFrame:
    """Rank top words by customer count, breaking ties by the lowest ``customer_id``."""
    return rank_top_values(top_words, "word", "customer_id", count).select(
        col("rank").alias("persona_rank"), "word", col("row_count").alias("customers")
    )


@job
def customer_personas(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    count: int = TOP_PERSONA_COUNT,
) -> DataFrame:
    """Rank the most common personas and write each customer's top word."""
    top_words = find_top_word_per_customer(read_clean_lines(spark, inputs, spread=True))
    stored = JobOutput(spark, output, "customer_personas").table(
        "favourite_words", top_words
    )
    return rank_personas(stored, count)


@job
def personas_without_stop_words(
    spark: SparkSession,
    inputs: Inputs,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    count: int = TOP_PERSONA_COUNT,
) -> DataFrame:
    """Rank the most common personas after removing stop words, so personas reflect products."""
    lines = read_clean_lines(spark, inputs, spread=True)
    return rank_personas(find_top_word_per_customer(lines, stop_words), count)


@job
def customer_top_words(
    spark: SparkSession, inputs: Inputs, *, count: int = 3
) -> DataFrame:
    """Rank each customer's most frequent words; a customer without words gets one null row."""
    word_counts = count_customer_words(read_clean_lines(spark, inputs, spread=True))
    return rank_top_words(word_counts, "customer_id", count)


@job
def persona_profiles(
    spark: SparkSession, inputs: Inputs, *, periods: ChurnPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute the customer count, spend and churn rate for each persona."""
    top_words = find_top_word_per_customer(read_clean_lines(spark, inputs, spread=True))
    customer_summary = summarise_customers(read_clean_lines(spark, inputs), periods)
    customers = top_words.filter(col("word").isNotNull()).join(
        customer_summary, "customer_id"
    )
    profiles = customers.groupBy("word").agg(
        F.count("*").alias("customers"),
        F.sum("line_count").alias("line_count"),
        F.sum("line_value").alias("gross_value"),
        count_if("in_first").alias("first_period_customers"),
        count_if("churned").alias("churned_customers"),
    )
    churn_rate = try_divide("churned_customers", "first_period_customers")
    return profiles.withColumn("churn_rate", churn_rate)


@job
def customer_descriptions(
    spark: SparkSession, inputs: Inputs, *, piece_size: int = 10_000
) -> DataFrame:
    """Concatenate each customer's descriptions in line order, in chunks of bounded size."""
    lines = read_clean_lines(spark, inputs)
    chunks = concat_in_order(lines, "customer_id", "description", "line_no", piece_size)
    return chunks.withColumnsRenamed(
        {"row_count": "line_count", "description": "descriptions"}
    )


@job
def top_descriptions(
    spark: SparkSession, inputs: Inputs, *, count: int = TOP_PERSONA_COUNT
) -> DataFrame:
    """Rank the most frequent full descriptions by line count."""
    ranking = rank_top_values(
        read_clean_lines(spark, inputs), "description", "line_no", count
    )
    return ranking.toDF("value_rank", "description", "line_count", "first_line_no")


@job
def approx_top_words(
    spark: SparkSession,
    inputs: Inputs,
    *,
    count: int = TOP_PERSONA_COUNT,
    count_error: float = 0.001,
) -> DataFrame:
    """Estimate the most frequent words, with counts within ``count_error`` times the word total."""
    lines = read_clean_lines(spark, inputs, spread=True)
    tokens = lines.select(explode(words(col("description"))).alias("word"))
    ranking = approximate_top_values(tokens, "word", count, count_error)
    return ranking.toDF("word_rank", "word", "occurrences", "total_words")
