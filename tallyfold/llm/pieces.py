"""Encode texts as SentencePiece ids and decode ids back to text.

An Aho-Corasick automaton built from the vocabulary scans the text in one pass. At each position its
output links yield every piece ending there, and each match updates that position's best score
(Viterbi).

In a unigram model any piece may follow any other. A BPE model's scores are merge ranks, and its
encoding is the unique path on which every adjacent pair is compatible, meaning that BPE re-encodes
the pair's text as the same two pieces (Berglund and van der Merwe, 2023). For BPE the search allows
only those transitions, so both model types produce the ids they were trained with.
"""

import math
from collections.abc import Iterator
from itertools import chain, count, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tallyfold.llm.frames import column, broadcast_model, map_text_batches
from tallyfold.llm.texts import Texts, lengths_to_offsets
from tallyfold.llm.word_cache import ENCODING_SLICE_BYTES, WordCache

# SentencePiece represents a space with this character.
SPACE_MARKER = "▁"
# An unknown character scores this much less than the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# Prime, so that id pairs are distributed evenly across the cache slots.
PAIR_CACHE_SIZE = 2_097_143
DECODE_BATCH_ROWS = 256


def encode_pieces(
    docs: DataFrame, model_path: str, *, verify: bool = False, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the SentencePiece ids of each full text, without BOS or EOS ids.

    ``model_path`` is read on the driver and must be a unigram or BPE model without user-defined
    symbols. Unknown characters use byte fallback if the model supports it, and the unknown id
    otherwise. With ``verify``, the same task also decodes the ids and adds ``round_trip``, which is
    true if the decoded text equals the input.

    Null and empty texts produce no ids. Rows are encoded independently, so duplicates are preserved
    and empty input produces empty output. Existing columns with the output names are overwritten.
    """
    model = Path(model_path).read_bytes()
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model) if verify else None

    def encode(texts: Texts) -> list[pa.Array]:
        ids = encoder.encode(texts)
        if decoder is None:
            return [ids]
        return [
            ids,
            pc.equal(decoder.decode(ids).cast(pa.large_binary()), texts.to_arrow()),
        ]

    output_schema = "ids array<int>" + (", round_trip boolean" if verify else "")
    return map_text_batches(docs, text_col, encode, output_schema, ENCODING_SLICE_BYTES)


def decode_pieces(
    df: DataFrame, model_path: str, *, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode each row's ids into ``output_col``, overwriting any existing column of that name.

    Decoding inverts encoding except for the model's normalisation, which treats U+2581 as a space.
    The result is null if the list is null or contains a null or out-of-vocabulary id. Control ids
    decode to an empty string, and invalid UTF-8 bytes become replacement characters.
    """
    get_decoder = broadcast_model(
        df.sparkSession, PieceDecoder(Path(model_path).read_bytes())
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_ROWS):
                yield get_decoder().decode(batch.slice(start, DECODE_BATCH_ROWS))

    return df.withColumn(output_col, decode(column(ids_col).cast("array<long>")))


class PieceEncoder:
    """Encoder that finds the best segmentation of each text under a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        self._unknown = processor.unk_id()
        self._pieces = processor.id_to_piece(ids)
        self._pieces[self._unknown] = ""
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        ).tolist()
        self._automaton = ahocorasick.Automaton()
        for id_ in normal_ids:
            self._automaton.add_word(self._pieces[id_], id_)
        self._automaton.make_automaton()

        self._lengths = np.array([len(piece) or 1 for piece in self._pieces])
        self._scores = np.array(processor.get_score(ids))
        self._scores[self._unknown] = self._scores[normal_ids].min() - UNKNOWN_PENALTY
        self._byte_ids = np.flatnonzero(processor.is_byte(ids))
        ranks = {self._pieces[id_]: float(self._scores[id_]) for id_ in normal_ids}
        self._merges = (
            None if _is_unigram(processor) else _BpeMergeCache(self._pieces, ranks)
        )
        self._spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ranks
        )
        alphabet = set("".join(ranks))
        self._separator = next(
            char for char in map(chr, count(1)) if char not in alphabet
        )
        self._cache = WordCache()

    def encode(self, texts: Texts) -> pa.Array:
        """Return the token ids of each text."""
        normalised = Texts.of(
            [self._model.normalize(text).encode() for text in texts.strings()]
        )
        is_word_start = np.zeros(len(normalised.data), bool)
        if not self._spans_words:
            byte0, byte1, byte2 = SPACE_MARKER.encode()
            data = normalised.data
            is_word_start[:-2] = (
                (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        return self._cache.encode(normalised, is_word_start, self.segment)

    def segment(self, words: list[str]) -> pa.Array:
        """Return the token ids on the Viterbi path of each normalised word."""
        text = self._separator.join([*words, ""])
        ends, ids = self._best_path(*self._matches(text), len(text))
        separators = np.searchsorted(ends, np.cumsum([len(word) + 1 for word in words]))
        is_unknown = ids == self._unknown
        counts = np.ones(len(ids), np.int64)
        is_unknown[separators], counts[separators] = False, 0
        if len(self._byte_ids):
            fallback_bytes = [
                text[end - 1].encode() for end in ends[is_unknown].tolist()
            ]
            counts[is_unknown] = list(map(len, fallback_bytes))
            ids = np.repeat(ids, counts)
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(b"".join(fallback_bytes), np.uint8)
            ]
        else:
            counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            ids = np.repeat(ids, counts)
        return pa.ListArray.from_arrays(
            np.r_[0, counts.cumsum()[separators]], ids.astype(np.int32)
        )

    def _matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and id of every matching piece and unknown character in a text."""
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int32)
        last_indices, ids = matches.reshape(-1, 2).T
        is_unknown = np.ones(len(text), bool)
        is_unknown[last_indices[self._lengths[ids] == 1]] = False
        unknown_indices = np.flatnonzero(is_unknown)
        return np.append(last_indices, unknown_indices) + 1, np.append(
            ids, np.full(len(unknown_indices), self._unknown)
        )

    def _best_path(
        self, ends: np.ndarray, ids: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi over the matches and return the end offsets and ids on the best path.

        Every path passes through the boundaries that no piece spans. The segments between them are
        independent, so the n-th position of every segment is updated in one vectorised step.
        """
        starts = ends - self._lengths[ids]
        positions = np.arange(length + 1)
        coverage_deltas = np.bincount(starts + 1, minlength=length + 1) - np.bincount(
            ends
        )
        is_boundary = coverage_deltas.cumsum() == 0
        depths = ends - np.maximum.accumulate(positions * is_boundary)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        # Position 0 holds the initial state shared by all segments.
        sources = np.where(is_boundary[starts], 0, starts)[order]
        ends = ends[order]
        ids = ids[order]
        best_scores = np.where(positions, -np.inf, 0.0)
        best_ids = np.full(length + 1, self._unknown)
        for start, stop in pairwise(np.bincount(depths).cumsum().tolist()):
            source = sources[start:stop]
            end = ends[start:stop]
            piece = ids[start:stop]
            if self._merges:
                is_compatible = self._merges.keep_apart(best_ids[source], piece)
                source = source[is_compatible]
                end = end[is_compatible]
                piece = piece[is_compatible]
            scores = best_scores[source] + self._scores[piece]
            np.maximum.at(best_scores, end, scores)
            # Break ties in favour of the longest piece, which the automaton reports first.
            best_matches = np.flatnonzero(scores == best_scores[end])[::-1]
            best_ids[end[best_matches]] = piece[best_matches]

        on_path = is_boundary.copy()
        cursors = positions[is_boundary][1:]
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - self._lengths[best_ids[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        return positions[on_path][1:], best_ids[on_path][1:]


class _BpeMergeCache:
    """Fixed-size cache of whether adjacent pieces are compatible under a BPE model."""

    def __init__(self, pieces: list[str], ranks: dict[str, float]) -> None:
        self._pieces, self._ranks = pieces, ranks
        self._answers: np.ndarray | None = None

    def keep_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE re-encodes the text of each id pair as the same two pieces."""
        if self._answers is None:
            self._answers = np.full(PAIR_CACHE_SIZE, -1)
        pair_keys = left * len(self._pieces) + right
        entries = self._answers[pair_keys % PAIR_CACHE_SIZE]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = 2 * new_keys + [
                self._stays(pair_key) for pair_key in new_keys.tolist()
            ]
            self._answers[new_keys % PAIR_CACHE_SIZE], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _stays(self, pair_key: int) -> bool:
        pieces = [
            self._pieces[id_]
            for id_ in divmod(pair_key, len(self._pieces))
            if self._pieces[id_]
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            ranks = [self._ranks.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if max(ranks) == -math.inf:
                break
            merge_index = ranks.index(max(ranks))
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == pieces


class PieceDecoder:
    """Decoder that converts SentencePiece ids to text using an id-to-bytes lookup table."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        piece_bytes = [_piece_to_bytes(processor, id_) for id_ in range(len(processor))]
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._added_prefix = (
            " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text, returning null if it is null or contains an invalid id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_invalid = (ids < 0) | (ids >= len(self._spellings))
        null_mask = id_lists.is_null().to_numpy(zero_copy_only=False, writable=True)
        null_mask[np.searchsorted(offsets, np.flatnonzero(is_invalid), "right") - 1] = (
            True
        )
        pieces = Texts.of(self._spellings.take(np.where(is_invalid, 0, ids)))
        texts = Texts(pieces.data, pieces.bounds[offsets]).strings()
        texts = [text.removeprefix(self._added_prefix) for text in texts]
        return pa.array(texts, pa.string(), mask=null_mask)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by attempting n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _piece_to_bytes(processor: SentencePieceProcessor, id_: int) -> bytes:
    piece = processor.id_to_piece(id_)
    if processor.is_byte(id_):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_control(id_) or processor.is_unknown(id_):
        return processor.decode([id_]).encode()
    return piece.replace(SPACE_MARKER, " ").encode()
