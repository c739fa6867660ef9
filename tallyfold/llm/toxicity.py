"""Score toxicity with a bidirectional gated recurrent network over overlapping windows of words.

A word enters the network as a hashed word embedding and the mean embedding of its character
n-grams. Attention pools a window's states into one logit, and a text is as toxic as its worst
window. Labels belong to whole texts, so each training step follows the worst window too.

A few words in hundreds make a text toxic, and gradients alone need many labels to find them. Each
embedding therefore has one more coordinate that is counted instead of learned: how strongly the
word or n-gram is confined to toxic training texts. While training, a text's own share is taken out
of those counts, so the network learns how far to trust them on texts that it has not seen.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfold.llm import recurrent
from tallyfold.llm.frames import SLICE_BYTES, map_text_batches
from tallyfold.llm.samples import LabelledSample, sample_by_labels
from tallyfold.llm.texts import (
    Texts,
    lengths_to_offsets,
    hash_to_buckets,
    combine_hashes,
    offsets_to_segment_ids,
    ranges,
    sum_embeddings_by_word,
)

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
WINDOWS_PER_BATCH = 512
SUBWORD_CHARACTERS = 6
EMBEDDED_CHARACTERS = 3
COUNT_BITS, EMBEDDING_BITS = 21, 16
DIMENSIONS, UNITS = 7, 12
TEXTS_PER_CLASS = 12
NETWORK_RATE, EMBEDDING_RATE = 0.02, 0.1
# The share of a toxic word's texts that are expected to be labelled toxic.
PURITY = 0.97


@dataclass(frozen=True)
class _Reading:
    """Texts as words and windows, with the hashes of their distinct words and n-grams."""

    codes: np.ndarray
    word_bounds: np.ndarray
    word_hashes: np.ndarray
    subword_hashes: np.ndarray
    letter_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Reading":
        words = texts.letters().words()
        spelled = words.spellings
        subwords = spelled.subwords(SUBWORD_CHARACTERS)
        return cls(
            words.codes, words.bounds, spelled.hashes(), subwords, spelled.bounds
        )

    def counted_buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets in which words, and the long n-grams of their letters, are counted."""
        hashes = (self.word_hashes, self.subword_hashes[:, -1])
        return tuple(hash_to_buckets(part, COUNT_BITS) for part in hashes)

    def embedded_buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding rows of words, and of the short n-grams of their letters."""
        hashes = (self.word_hashes, self.subword_hashes[:, EMBEDDED_CHARACTERS - 1])
        return tuple(hash_to_buckets(part, EMBEDDING_BITS) for part in hashes)

    def letters_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of these words' letters, and how many each word has."""
        lengths = self.letter_bounds[codes + 1] - self.letter_bounds[codes]
        return ranges(self.letter_bounds[codes], lengths), lengths

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word codes and the mask of all windows, and the bounds of each text's."""
        counts = np.diff(self.word_bounds)
        further = -(-np.maximum(counts - WINDOW_WORDS, 0) // WINDOW_STRIDE)
        bounds = lengths_to_offsets((counts > 0) + further)
        owners = offsets_to_segment_ids(bounds)
        numbers = np.arange(len(owners)) - bounds[owners]
        starts = self.word_bounds[owners] + numbers * WINDOW_STRIDE
        places = np.arange(WINDOW_WORDS)[:, None] + starts
        return (
            self.codes.take(places, mode="clip"),
            places < self.word_bounds[owners + 1],
            bounds,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The network, its word and character embeddings, and the counted evidence of each bucket."""

    network: recurrent.Parameters
    embeddings: np.ndarray
    evidence: np.ndarray

    @classmethod
    def fit(cls, sample: LabelledSample, steps: int, seed: int) -> "ToxicityModel":
        """Train on batches with equally many toxic and other texts."""
        random = np.random.default_rng(seed)
        network = recurrent.init_parameters(2 * DIMENSIONS + 2, UNITS, random)
        embeddings = np.zeros((2, 1 << EMBEDDING_BITS, DIMENSIONS), np.float32)
        classes = [
            _drop_near_duplicates(
                sample.texts.take(np.flatnonzero(sample.labels == label))
            )
            for label in (0, 1)
        ]
        if not all(map(len, classes)):
            network["output"][:] = 0
            network["bias"][:] = np.log((len(classes[1]) + 1) / (len(classes[0]) + 2))
            return cls(network, embeddings, np.zeros(1 << COUNT_BITS, np.float16))

        clean, toxic = map(_count_texts_by_bucket, classes)
        rate = min(toxic.sum() / (toxic.sum() + clean.sum()), 0.9)
        model = cls(network, embeddings, _toxicity_evidence(toxic, clean, rate))
        unseen = [
            cls(
                network,
                embeddings,
                _toxicity_evidence(toxic - label, clean - (1 - label), rate),
            )
            for label in (0, 1)
        ]
        optimiser = recurrent.Adam(network)
        for pace in np.minimum(1, np.linspace(2, 0, steps, endpoint=False)).tolist():
            slopes = []
            for label, texts in enumerate(classes):
                batch = texts.take(random.integers(len(texts), size=TEXTS_PER_CLASS))
                slopes.append(unseen[label]._learn(batch, label, pace * EMBEDDING_RATE))
            gradients = {name: slopes[0][name] + slopes[1][name] for name in network}
            optimiser.step(gradients, pace * NETWORK_RATE)
        # Training saw both classes equally often; the corpus does not hold them so.
        network["bias"] += np.log(sample.totals[1] / sample.totals[0])
        return model

    def score(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's probability of being toxic, and its number of windows."""
        reading = _Reading.of(texts)
        codes, mask, bounds = reading.windows()
        logits = self._logits(self._vectors(reading), codes, mask).astype(np.float64)
        scores = np.zeros(len(texts))
        windows = np.diff(bounds)
        worst = np.maximum.reduceat(logits, bounds[:-1][windows > 0])
        scores[windows > 0] = recurrent.sigmoid(worst)
        return [scores, windows]

    def _vectors(self, reading: _Reading) -> np.ndarray:
        """Return the network's input for each distinct word."""
        words, subwords = reading.embedded_buckets()
        lengths = np.diff(reading.letter_bounds).astype(np.float32)
        spelled = sum_embeddings_by_word(
            self.embeddings[1], subwords, reading.letter_bounds
        )
        of_word, of_subwords = (
            self.evidence.take(buckets).astype(np.float32)
            for buckets in reading.counted_buckets()
        )
        strongest = np.maximum.reduceat(of_subwords, reading.letter_bounds[:-1])
        return np.column_stack(
            [
                self.embeddings[0].take(words, axis=0),
                spelled / lengths[:, None],
                of_word,
                strongest,
            ]
        )

    def _logits(
        self, vectors: np.ndarray, codes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        logits = np.empty(codes.shape[1], np.float32)
        for start in range(0, len(logits), WINDOWS_PER_BATCH):
            part = slice(start, start + WINDOWS_PER_BATCH)
            inputs = vectors.take(codes[:, part], axis=0)
            logits[part] = recurrent.forward(self.network, inputs, mask[:, part]).logits
        return logits

    def _learn(self, texts: Texts, label: int, rate: float) -> recurrent.Parameters:
        """Move the embeddings by each text's worst window; return the network's gradients."""
        reading = _Reading.of(texts)
        vectors = self._vectors(reading)
        codes, mask, bounds = reading.windows()
        ranking = np.lexsort(
            (self._logits(vectors, codes, mask), offsets_to_segment_ids(bounds))
        )
        worst = ranking[bounds[1:] - 1]
        codes, mask = codes[:, worst], mask[:, worst]
        done = recurrent.forward(self.network, vectors[codes], mask, remember=True)
        errors = (recurrent.sigmoid(done.logits) - label) / len(texts)
        gradients, by_input = recurrent.backward(self.network, done, errors)

        codes, moves = codes[mask], -rate * by_input[mask]
        words, subwords = reading.embedded_buckets()
        letters, lengths = reading.letters_of(codes)
        by_letter = np.repeat(
            moves[:, DIMENSIONS : 2 * DIMENSIONS] / lengths[:, None], lengths, 0
        )
        np.add.at(self.embeddings[0], words[codes], moves[:, :DIMENSIONS])
        np.add.at(self.embeddings[1], subwords[letters], by_letter.astype(np.float32))
        return gradients


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 6000,
    max_training_bytes: int = 24 << 20,
    steps: int = 200,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the network on a bounded sample of the documents labelled 1 (toxic) or 0.

    Other labels, null ids and texts without letters are ignored, and copies count once. Without
    both classes, all texts get the labels' smoothed rate.
    """
    bounds = (max_training_rows, max_training_bytes)
    sample = sample_by_labels(docs, labels, id_col, text_col, label_col, *bounds)
    return ToxicityModel.fit(sample, steps, seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of toxicity; ``n_windows``; and ``predicted``, 1 from 0.5 up.

    Words are runs of letters here, whatever their case. Windows cover the whole text, however long.
    A text without letters, null or not, has no window and scores 0. Only the text matters, so
    repeats agree. Input columns with the names of the results are replaced, and an empty table
    stays empty.
    """
    scored = map_text_batches(
        docs, text_col, model.score, "score double, n_windows long"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _drop_near_duplicates(texts: Texts) -> Texts:
    """Keep one text per smallest hash of a word triple, lest copies vouch for each other."""
    first_with: dict[int, bytes] = {}
    for part in texts.slices(SLICE_BYTES):
        words = part.letters().words()
        by_text = np.split(words.spellings.hashes()[words.codes], words.bounds[1:-1])
        for text, hashes in zip(part, by_text, strict=True):
            if len(hashes):
                triples = combine_hashes(
                    combine_hashes(combine_hashes(0, hashes), np.roll(hashes, 1)),
                    np.roll(hashes, 2),
                )
                first_with.setdefault(int(triples.min()), text)
    return Texts.of(list(first_with.values()))


def _count_texts_by_bucket(texts: Texts) -> np.ndarray:
    counts = np.zeros(1 << COUNT_BITS, np.float32)
    for part in texts.slices(SLICE_BYTES):
        reading = _Reading.of(part)
        words, subwords = reading.counted_buckets()
        for codes in np.split(reading.codes, reading.word_bounds[1:-1]):
            # An index that is named several times is still raised only once.
            counts[np.append(words[codes], subwords[reading.letters_of(codes)[0]])] += 1
    return counts


def _toxicity_evidence(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """Weigh "found almost only in toxic texts" against "found anywhere", on a compressed scale."""
    log_factor = np.maximum(toxic, 0) * np.log(PURITY / rate)
    log_factor += np.maximum(clean, 0) * np.log((1 - PURITY) / (1 - rate))
    return (4 * np.tanh(np.maximum(log_factor, 0) / 20) ** 2).astype(np.float16)
