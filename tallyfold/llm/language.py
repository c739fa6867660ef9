"""Identify languages from averaged embeddings of hashed subwords (Joulin et al., 2017).

A linear softmax classifier is applied to the mean embedding of a text's character n-grams. Part of
the labelled sample is held out to calibrate two rejection criteria: low probability after
length-dependent temperature scaling, and low familiarity (mean log subword frequency), which
detects out-of-distribution text such as unseen scripts.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame

from tallyfold.llm.frames import SLICE_BYTES, map_text_batches
from tallyfold.llm.samples import LabelledSample, sample_by_column
from tallyfold.llm.texts import (
    Texts,
    lengths_to_offsets,
    hash_to_buckets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
    sum_embeddings_by_word,
)

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
HASH_BITS = 17
EMBEDDING_DIM = 15
BATCH_SIZE, LEARNING_RATE = 32, 0.5
# Passage length range in bytes for training and calibration, so that short texts are covered.
SHORTEST_PASSAGE, LONGEST_PASSAGE = 8, 256
CALIBRATION_EVERY, CALIBRATION_PASSAGES = 5, 2000
# Calibration search grid: logit scale factors, and letter counts at which the factor is halved.
SHARPNESS_GRID = np.geomspace(0.25, 16, 13)
HALF_LENGTH_GRID = (0, 2, 4, 8, 16, 32, 64, 128, 256)
SUM_BATCH_ROWS = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated softmax language classifier over hashed subword embeddings.

    Each row of ``table`` holds one hash bucket's embedding, followed by its log frequency.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_familiarity: float = 0.0

    @classmethod
    def fit(cls, sample: LabelledSample, steps: int, seed: int) -> "LanguageModel":
        """Train with SGD, holding out every fifth text of each language for calibration."""
        valid_indices = np.flatnonzero(_has_letter(sample.texts))
        texts = sample.texts.take(valid_indices)
        languages, class_ids = np.unique(
            sample.labels[valid_indices], return_inverse=True
        )
        rng = np.random.default_rng(seed)
        model = cls(
            tuple(map(str, languages)),
            np.zeros((1 << HASH_BITS, EMBEDDING_DIM + 1), np.float32),
            rng.normal(
                0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))
            ).astype(np.float32),
        )
        if not len(languages):
            return model
        held_out = np.zeros(len(texts), bool)
        for class_id in range(len(languages)):
            held_out[
                np.flatnonzero(class_ids == class_id)[
                    CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY
                ]
            ] = 1
        train_indices = np.flatnonzero(~held_out)
        model._descend(texts.take(train_indices), class_ids[train_indices], steps, rng)
        model._count_subwords(texts.take(train_indices))
        calibration_indices = (
            np.flatnonzero(held_out) if held_out.any() else train_indices
        )
        return model._calibrated(
            texts.take(calibration_indices), class_ids[calibration_indices], rng
        )

    def predict(self, texts: Texts, min_score: float) -> list[np.ndarray]:
        """Return each text's predicted language, its probability and a rejection flag."""
        if not self.languages:
            return [np.full(len(texts), value) for value in (UNDETERMINED, 0.0, True)]
        logits, familiarity, letter_counts = self._read(texts)
        probs = _softmax(
            _apply_temperature_scaling(
                logits, letter_counts, self.sharpness, self.half_length
            )
        )
        has_letter = _has_letter(texts)
        predicted = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        score = np.where(has_letter, probs.max(axis=1), 0.0)
        return [
            predicted,
            score,
            ~has_letter | (score < min_score) | (familiarity < self.min_familiarity),
        ]

    def _read(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, mean log subword frequency and letter count."""
        words = texts.letters().words()
        vocab = words.spellings
        buckets = hash_to_buckets(vocab.subwords(MAX_SUBWORD_LENGTH), HASH_BITS)
        word_embeddings = sum_embeddings_by_word(self.table, buckets, vocab.bounds)
        sums = np.zeros((len(texts), EMBEDDING_DIM + 1))
        for text_sum, (start, end) in zip(
            sums, pairwise(words.bounds.tolist()), strict=True
        ):
            for batch_start in range(start, end, SUM_BATCH_ROWS):
                codes = words.codes[
                    batch_start : min(batch_start + SUM_BATCH_ROWS, end)
                ]
                text_sum += np.einsum("ij->j", word_embeddings.take(codes, axis=0))
        letter_counts = segment_sums(vocab.lengths[words.codes], words.bounds)
        means = sums / np.maximum(letter_counts * MAX_SUBWORD_LENGTH, 1)[:, None]
        return (
            np.einsum("ij,jk->ik", means[:, :-1], self.weights),
            means[:, -1],
            letter_counts,
        )

    def _descend(
        self, texts: Texts, class_ids: np.ndarray, steps: int, rng: np.random.Generator
    ) -> None:
        embeddings = self.table[:, :-1]
        weights = self.weights
        for learning_rate in np.linspace(
            LEARNING_RATE, 0, steps, endpoint=False
        ).tolist():
            batch_indices = rng.integers(len(texts), size=BATCH_SIZE)
            buckets, frequencies = _compute_subword_frequencies(
                _sample_passages(texts, batch_indices, rng)
            )
            hidden = frequencies @ embeddings[buckets]
            errors = _softmax(hidden @ weights)
            errors[np.arange(BATCH_SIZE), class_ids[batch_indices]] -= 1
            embeddings[buckets] -= learning_rate * frequencies.T @ (errors @ weights.T)
            weights -= learning_rate * hidden.T @ errors

    def _count_subwords(self, texts: Texts) -> None:
        counts = np.zeros(len(self.table))
        for batch in texts.slices(SLICE_BYTES):
            words = batch.letters().words()
            occurrences = np.repeat(
                np.bincount(words.codes), words.spellings.lengths * MAX_SUBWORD_LENGTH
            )
            buckets = hash_to_buckets(
                words.spellings.subwords(MAX_SUBWORD_LENGTH), HASH_BITS
            )
            counts += np.bincount(buckets.ravel(), occurrences, len(counts))
        self.table[:, -1] = np.log1p(counts)

    def _calibrated(
        self, texts: Texts, class_ids: np.ndarray, rng: np.random.Generator
    ) -> "LanguageModel":
        indices = rng.integers(len(texts), size=CALIBRATION_PASSAGES)
        logits, familiarity, letter_counts = self._read(
            _sample_passages(texts, indices, rng)
        )

        def log_loss(params: tuple[float, float]) -> float:
            probs = _softmax(_apply_temperature_scaling(logits, letter_counts, *params))
            return -np.log(
                probs[np.arange(len(indices)), class_ids[indices]] + 1e-4
            ).mean()

        sharpness, half_length = min(
            product(SHARPNESS_GRID, HALF_LENGTH_GRID), key=log_loss
        )
        # Unseen scripts hash to random buckets, so they score near the mean over all buckets. Set
        # the threshold halfway between that mean and the 1st percentile of the calibration passages.
        first_percentile = (
            np.quantile(familiarity[letter_counts > 0], 0.01)
            if letter_counts.any()
            else 0.0
        )
        threshold = (first_percentile + self.table[:, -1].mean()) / 2
        return replace(
            self,
            sharpness=sharpness,
            half_length=half_length,
            min_familiarity=threshold,
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_training_rows: int = 4000,
    max_training_bytes: int = 24 << 20,
    steps: int = 600,
    seed: int = 0,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on a size-limited sample that is roughly balanced across languages.

    Rows with no label or no letters are ignored, and duplicate texts count once. The defaults suit
    a handful of languages; for more, increase the sample limits and ``steps`` proportionally.
    """
    sample = sample_by_column(
        docs, text_col, label_col, max_training_rows, max_training_bytes
    )
    return LanguageModel.fit(sample, steps, seed)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A text is rejected if it scores below ``min_score`` or its subwords are out of distribution; its
    most likely language is still reported. Null texts and texts without letters are labelled "und"
    with score 0 and rejected, as is every text if the model has no languages. Predictions depend
    only on the text, so duplicates get the same result. Existing columns with the output names are
    overwritten. Empty input produces empty output.
    """
    predict = partial(model.predict, min_score=min_score)
    output_schema = "lang_pred string, score double, rejected boolean"
    return map_text_batches(docs, text_col, predict, output_schema)


def _has_letter(texts: Texts) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts.strings()], bool)


def _sample_passages(
    texts: Texts, indices: np.ndarray, rng: np.random.Generator
) -> Texts:
    """Sample a passage of random length and offset from each text in ``indices``."""
    target_lengths = SHORTEST_PASSAGE * (
        LONGEST_PASSAGE / SHORTEST_PASSAGE
    ) ** rng.random(len(indices))
    text_lengths = texts.lengths[indices]
    lengths = np.minimum(target_lengths.astype(np.int64), text_lengths)
    starts = texts.bounds[indices] + rng.integers(text_lengths - lengths + 1)
    return Texts(texts.data[ranges(starts, lengths)], lengths_to_offsets(lengths))


def _compute_subword_frequencies(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a small batch's distinct subword buckets and their relative frequencies per text."""
    words = texts.letters().words()
    tokens = words.spellings.take(words.codes)
    subword_buckets = hash_to_buckets(
        tokens.subwords(MAX_SUBWORD_LENGTH), HASH_BITS
    ).ravel()
    buckets, inverse = np.unique(subword_buckets, return_inverse=True)
    flat_indices = (
        offsets_to_segment_ids(tokens.bounds[words.bounds] * MAX_SUBWORD_LENGTH)
        * len(buckets)
        + inverse
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * len(buckets)).astype(
        np.float32
    )
    counts = counts.reshape(len(texts), len(buckets))
    return buckets, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _apply_temperature_scaling(
    logits: np.ndarray, letter_counts: np.ndarray, sharpness: float, half_length: float
) -> np.ndarray:
    return (
        logits
        * (sharpness * letter_counts / np.maximum(letter_counts + half_length, 1))[
            :, None
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
