"""Cache token ids per word. Natural text is so repetitive that this avoids most encoding work."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.llm.texts import Texts

# Each lookup scans the whole cache, so use large slices to amortise the cost.
ENCODING_SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 48 << 20
# Uncached words are encoded in batches of this size.
NEW_WORD_BYTES = 1 << 15


class WordCache:
    """A size-bounded LFU cache of token ids per word, backed by Arrow arrays."""

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.float32)

    def encode(
        self,
        texts: Texts,
        word_starts: np.ndarray,
        encode_words: Callable[[list[str]], pa.Array],
    ) -> pa.Array:
        """Return each text's token ids, splitting it before each byte flagged in ``word_starts``.

        ``encode_words`` is called for cache misses. No token may span a word boundary.
        """
        is_boundary = np.append(word_starts, True)
        is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_array = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        cache_indices = self._entries_of(dict_array.dictionary, encode_words)
        ids_by_word = self._ids.take(cache_indices).take(dict_array.indices)
        self._make_room()
        text_offsets = ids_by_word.offsets.take(
            np.searchsorted(word_offsets, texts.bounds)
        )
        return pa.ListArray.from_arrays(text_offsets, ids_by_word.values)

    def _entries_of(
        self, words: pa.Array, encode_words: Callable[[list[str]], pa.Array]
    ) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any misses."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = [
            encode_words(batch.strings())
            for batch in Texts.of(new_words).slices(NEW_WORD_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.append(self._uses, np.zeros(len(misses), np.float32))
        self._uses[cache_indices] += 1
        return cache_indices

    def _make_room(self) -> None:
        """Evict the least-used quarter and decay usage counts until the cache fits its limit."""
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            keep_indices = np.sort(
                np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
            )
            self._words, self._ids = self._words.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = self._uses[keep_indices] * np.float32(0.9)
