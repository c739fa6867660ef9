"""Score document quality from text and site-level priors using hierarchical empirical Bayes.

A logistic classifier predicts the probability that each text is good. These probabilities are
aggregated to estimate the rate of good documents per host and per path within a host. Beta priors
shrink each path towards its host and each host towards the corpus, with strengths estimated from
the between-group variance. The path's leave-one-out rate then replaces the corpus rate as the
document's prior.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    try_parse_url,
    when,
)

from tallyfold.llm.frames import (
    SLICE_BYTES,
    column,
    materialise,
    left_join_with_skew_handling,
    map_text_batches,
)
from tallyfold.llm.samples import LabelledSample, sample_by_labels
from tallyfold.llm.texts import Texts, offsets_to_segment_ids

NUM_BYTE_VALUES = 256
NUM_FEATURES = NUM_BYTE_VALUES + 5
RIDGE_PENALTY = 0.01
NEWTON_STEPS = 50
# Clip the log-odds of texts and priors so that neither is treated as certain.
MAX_LOG_ODDS = 12.0
# Bounds on prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on a text's byte frequencies, length and repetition."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: LabelledSample) -> "QualityModel":
        """Fit with Newton's method, reweighting to the source table's class distribution."""
        weights = np.zeros(NUM_FEATURES)
        num_good = sample.totals.get(1, 0)
        num_bad = sample.totals.get(0, 0)
        if len(set(sample.labels)) < 2:
            weights[-1] = np.log((num_good + 1) / (num_bad + 1))
            return cls(weights)
        features = np.concatenate(
            [_extract_features(batch) for batch in sample.texts.slices(SLICE_BYTES)]
        )
        class_priors = np.array([num_bad, num_good]) / (num_good + num_bad)
        sample_weights = (class_priors * len(features) / np.bincount(sample.labels))[
            sample.labels
        ]
        for _ in range(NEWTON_STEPS):
            probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
            gradient = (
                features.T @ (sample_weights * (probabilities - sample.labels))
                + RIDGE_PENALTY * weights
            )
            hessian = (
                features.T * (sample_weights * probabilities * (1 - probabilities))
            ) @ features
            step = np.linalg.solve(
                hessian + RIDGE_PENALTY * np.eye(NUM_FEATURES), gradient
            )
            weights -= step
            if step @ gradient < 1e-9:
                break
        return cls(weights)

    def log_odds(self, texts: Texts) -> np.ndarray:
        """Return the log-odds that each text is good, or ``-MAX_LOG_ODDS`` if it has no words."""
        features = _extract_features(texts)
        logits = np.clip(
            (features * self.weights).sum(axis=1), -MAX_LOG_ODDS, MAX_LOG_ODDS
        )
        return np.where(features[:, NUM_BYTE_VALUES] > 0, logits, -MAX_LOG_ODDS)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 6000,
    max_training_bytes: int = 24 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the text classifier on a bounded sample of the documents labelled 1 (good) or 0 (bad).

    Other labels and null ids are ignored. If the sample lacks either class, the model predicts the
    smoothed base rate of the labels.
    """
    sample_limits = (max_training_rows, max_training_bytes)
    return QualityModel.fit(
        sample_by_labels(docs, labels, id_col, text_col, label_col, *sample_limits)
    )


def extract_url_host(url: Column) -> Column:
    """Return a URL's host in lower case without "www.", or null if the URL is malformed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def extract_url_section(url: Column) -> Column:
    """Return the first directory in a URL's path, or an empty string for top-level pages."""
    return regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each text and combine the score with its site's prior using ``add_site_posteriors``.

    Null texts and texts with no words score close to 0. Every row is counted and returned,
    including duplicates and rows with null ids. Other columns are ignored, and empty input gives
    empty output.
    """
    input_df = docs.select(
        column(id_col).alias("id"),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        column(text_col).alias("text"),
    )
    log_odds_df = map_text_batches(
        input_df, "text", lambda texts: [model.log_odds(texts)], "odds double"
    )
    scored_df = materialise(
        log_odds_df.select(
            "id", "host", "path", _sigmoid(col("odds")).alias("text_score")
        )
    )
    return add_site_posteriors(scored_df).withColumnRenamed("id", id_col)


def add_site_posteriors(scored_df: DataFrame) -> DataFrame:
    """Add posterior columns to a DataFrame of ``id``, ``host``, ``path`` and ``text_score``.

    ``host_rate`` and ``path_rate`` are the leave-one-out posterior rates of good documents for the
    host and path. ``score`` is the document's posterior, and ``kept`` is true if it is at least
    0.5. A null path falls back to the host rate, and a null host to the corpus rate. The input is
    scanned more than once.
    """
    # Sum as decimals so that the result does not depend on row order.
    expected_good = F.sum(col("text_score").cast("decimal(10, 9)"))
    path_stats_df = materialise(
        scored_df.groupBy("host", "path").agg(
            count("*").alias("n"), expected_good.alias("good")
        )
    )
    agg_exprs = [F.sum("n").alias("host_n"), F.sum("good").alias("host_good")]
    host_stats_df = materialise(path_stats_df.groupBy("host").agg(*agg_exprs))
    corpus_n, corpus_good = host_stats_df.agg(
        F.sum("host_n"), F.sum("host_good")
    ).first()
    corpus_n = corpus_n or 0
    corpus_good = float(corpus_good or 0)
    corpus_rate = lit((corpus_good + 0.5) / (corpus_n + 1))

    host_stats_df = host_stats_df.filter("host IS NOT NULL")
    site_stats_df = materialise(
        left_join_with_skew_handling(path_stats_df, host_stats_df, "host", "host_n")
    )
    corpus_totals = [lit(corpus_n), lit(corpus_good)]
    host_strength = prior_strength(
        host_stats_df.select("host_n", "host_good", *corpus_totals)
    )
    non_null_paths_df = site_stats_df.filter("path IS NOT NULL")
    path_strength = prior_strength(
        non_null_paths_df.select("n", "good", "host_n", "host_good")
    )

    def posterior_rate(
        group_col: str, count_col: str, good_col: str, prior: Column, strength: float
    ) -> Column:
        leave_one_out_good = greatest(
            col(good_col).cast("double") - col("text_score"), lit(0.0)
        )
        rate = (leave_one_out_good + strength * prior) / (col(count_col) - 1 + strength)
        return when(
            col("host").isNotNull() & col(group_col).isNotNull(), rate
        ).otherwise(prior)

    site_key = struct("host", "path").alias("site")
    site_lookup_df = site_stats_df.select(site_key, "n", "good", "host_n", "host_good")
    host_rate = posterior_rate(
        "host", "host_n", "host_good", corpus_rate, host_strength
    )
    log_likelihood_ratio = _logit(col("text_score")) - _logit(corpus_rate)
    return (
        left_join_with_skew_handling(
            scored_df.select("*", site_key), site_lookup_df, "site", "n"
        )
        .withColumn("host_rate", host_rate)
        .withColumn(
            "path_rate",
            posterior_rate("path", "n", "good", col("host_rate"), path_strength),
        )
        .withColumn("score", _sigmoid(log_likelihood_ratio + _logit(col("path_rate"))))
        .select(*scored_df.columns, "host_rate", "path_rate", "score")
        .withColumn("kept", col("score") >= 0.5)
    )


def prior_strength(groups: DataFrame) -> float:
    """Estimate the beta prior's pseudo-count by the method of moments (Kleinman, 1973).

    The columns are, in order, a group's total and good document counts, then its parent's. The
    more the between-group variance exceeds the sampling variance, the weaker the prior.
    """
    groups = groups.toDF("n", "good", "parent_n", "parent_good").filter("n < parent_n")
    n, good, parent_n, parent_good = (
        col(name).cast("double") for name in groups.columns
    )
    parent_rate = try_divide(parent_good, parent_n)
    sampling_variance = (
        parent_rate * (1 - parent_rate) * (parent_n - n) / (parent_n - 1)
    )
    moments = [
        n * (good / n - parent_rate) ** 2 - sampling_variance,
        (n - 1) * sampling_variance,
    ]
    excess_variance, scale = groups.agg(
        *[F.sum(term.cast("decimal(28, 12)")) for term in moments]
    ).first()
    if not scale or excess_variance <= 0:
        return MAX_STRENGTH
    return min(max(float(scale / excess_variance) - 1, MIN_STRENGTH), MAX_STRENGTH)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    epsilon = float(np.exp(-MAX_LOG_ODDS)) / 2
    clipped = least(greatest(probability, lit(epsilon)), lit(1 - epsilon))
    return log(clipped / (1 - clipped))


def _extract_features(texts: Texts) -> np.ndarray:
    """Return square-root byte frequencies, word count and length, repetition, and an intercept."""
    bin_indices = offsets_to_segment_ids(texts.bounds) * NUM_BYTE_VALUES + texts.data
    byte_counts = np.bincount(
        bin_indices, minlength=len(texts) * NUM_BYTE_VALUES
    ).reshape(-1, NUM_BYTE_VALUES)
    words = texts.words()
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            np.sqrt(byte_counts / np.maximum(texts.lengths, 1)[:, None]),
            np.log1p(words.counts) / 10,
            np.log1p(texts.lengths / n_words) / 4,
            words.repeated(1) / n_words,
            words.repeated(3) / n_words,
            np.ones(len(texts)),
        ]
    )
