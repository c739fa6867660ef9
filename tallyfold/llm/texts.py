"""Text batches stored as flat NumPy arrays, so that tasks can vectorise per-word operations."""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPACE_CODE_POINT = 32
CHARACTERS_PER_CHUNK = 64


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a flat array. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def sum_embeddings_by_word(
    embeddings: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each word, sum the rows of ``embeddings`` indexed by its characters' ``buckets``."""
    lengths = np.diff(offsets)
    sums = np.zeros((len(lengths), embeddings.shape[1]), embeddings.dtype)
    # Group words by length, since NumPy sums rectangular arrays much faster than ragged segments.
    for length in np.unique(lengths).tolist():
        word_indices = np.flatnonzero(lengths == length)
        for chunk_start in range(0, length, CHARACTERS_PER_CHUNK):
            positions = np.arange(
                chunk_start, min(chunk_start + CHARACTERS_PER_CHUNK, length)
            )
            bucket_ids = buckets.take(
                offsets[word_indices, None] + positions, axis=0
            ).reshape(len(word_indices), -1)
            sums[word_indices] += embeddings.take(bucket_ids.T, axis=0).sum(axis=0)
    return sums


def combine_hashes(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into 32-bit hashes, element-wise."""
    mixed = np.add(hashes, values, dtype=np.uint32, casting="unsafe")
    mixed *= np.uint32(0x9E3779B1)
    mixed ^= mixed >> 15
    mixed *= np.uint32(0x85EBCA77)
    return mixed


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 32-bit hashes to ``2 ** bits`` buckets."""
    return hashes >> (32 - bits)


def is_space(values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (values == SPACE_CODE_POINT) | ((values >= 9) & (values <= 13))


@dataclass(frozen=True)
class Texts:
    """A batch of texts, stored as concatenated UTF-8 bytes or code points plus their offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Iterable[bytes], dtype: type = np.uint8) -> "Texts":
        """Create a batch from binary values, which must not be null."""
        array = (
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_binary())
        )
        if not len(array):
            return cls(np.zeros(0, dtype), lengths_to_offsets([]))
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        offsets = (self.bounds * self.data.itemsize).tolist()
        return (data[start:end] for start, end in pairwise(offsets))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return an Arrow binary array that shares the text data."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.data.itemsize),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> list[str]:
        """Decode the texts; invalid bytes become replacement characters."""
        return [text.decode(errors="replace") for text in self]

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at the given indices."""
        return Texts.of(self.to_arrow().take(indices), self.data.dtype)

    def slices(self, max_size: int) -> Iterator["Texts"]:
        """Yield batches of whole texts with at most ``max_size`` bytes or code points each.

        A text longer than the limit gets its own batch.
        """
        start_index = 0
        while start_index < len(self):
            start_offset = self.bounds[start_index]
            end_index = max(
                start_index + 1,
                np.searchsorted(self.bounds, start_offset + max_size, "right") - 1,
            )
            yield Texts(
                self.data[start_offset : self.bounds[end_index]],
                self.bounds[start_index : end_index + 1] - start_offset,
            )
            start_index = end_index

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each text."""
        positions = ranges(np.ones(len(self), np.int64), self.lengths)
        return combine_hashes(
            0,
            segment_sums(
                combine_hashes(combine_hashes(0, positions), self.data), self.bounds
            ),
        )

    def letters(self) -> "Texts":
        """Return lower-case code points, replacing all but letters and marks with spaces."""
        strings = self.strings()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        counts = np.bincount(code_points)
        translation_table = np.full(len(counts), SPACE_CODE_POINT, np.uint32)
        for character in map(chr, np.flatnonzero(counts)):
            if unicodedata.category(character)[0] in "LM":
                translation_table[ord(character)] = ord(character.lower()[0])
        return Texts(
            translation_table.take(code_points),
            lengths_to_offsets([len(string) for string in strings]),
        )

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        in_word = ~is_space(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = (
            Texts(self.data[in_word], lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        vocabulary = Texts.of(encoded.dictionary, self.data.dtype)
        return Words(
            encoded.indices.to_numpy(), np.searchsorted(starts, self.bounds), vocabulary
        )

    def subwords(self, max_n: int) -> np.ndarray:
        """Hash the character n-grams of length 1 to ``max_n``, treating each text as one word.

        The result has one row per character and one column per n. For n >= 2, n-grams start at the
        previous character. Words are padded with spaces so that n-grams capture word boundaries.
        """
        previous_chars = np.roll(self.data, 1)
        previous_chars[self.bounds[:-1]] = SPACE_CODE_POINT
        ngram_hashes = [combine_hashes(0, self.data)]
        ngram_hashes.append(combine_hashes(ngram_hashes[0], previous_chars))
        next_chars = self.data
        while len(ngram_hashes) < max_n:
            next_chars = np.roll(next_chars, -1)
            next_chars[self.bounds[1:] - 1] = SPACE_CODE_POINT
            ngram_hashes.append(combine_hashes(ngram_hashes[-1], next_chars))
        return np.stack(ngram_hashes[:max_n], axis=1)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, dictionary-encoded as indices into ``spellings``."""

    codes: np.ndarray
    bounds: np.ndarray
    spellings: Texts

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram that repeats within that text."""
        text_ids = offsets_to_segment_ids(self.bounds)
        starts = np.flatnonzero(
            np.arange(len(text_ids)) + ngram_size <= self.bounds[text_ids + 1]
        )
        ngram_ids = text_ids[starts]
        for shift in range(ngram_size):
            extended_keys = ngram_ids * len(self.spellings) + self.codes[starts + shift]
            ngram_ids = (
                pa.array(extended_keys)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        covered = np.zeros(len(text_ids), bool)
        for shift in range(ngram_size):
            covered[repeated_starts + shift] = True
        return segment_sums(covered, self.bounds)
