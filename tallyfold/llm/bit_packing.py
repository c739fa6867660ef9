"""Fixed-width bit packing of non-negative integers, least significant bit first.

A group of eight values always ends on a byte boundary. Packing and unpacking therefore treat the
data as eight interleaved lanes, and the packed format supports random access.
"""

import numpy as np

IDS_PER_GROUP = 8
MAX_BITS = 31


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ids, zero-padding their count to a multiple of eight."""
    if not 1 <= bit_width <= MAX_BITS or (
        len(ids) and (ids.min() < 0 or int(ids.max()) >> bit_width)
    ):
        raise ValueError(f"the ids do not fit {bit_width} bits")
    groups = np.pad(ids, (0, -len(ids) % IDS_PER_GROUP)).reshape(-1, IDS_PER_GROUP)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane in range(IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte_index in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte_index] |= (shifted >> 8 * byte_index).astype(
                np.uint8
            )
    return packed.tobytes()


def unpack(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack complete groups of eight ids."""
    ids = np.empty((len(packed) // bit_width, IDS_PER_GROUP), np.int32)
    padded = packed + bytes(bit_width + 8)
    for lane in range(IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(len(ids), "<u8", padded, byte_offset, (bit_width,))
        ids[:, lane] = (words >> shift) & ((1 << bit_width) - 1)
    return ids.ravel()


def byte_range(start: int, stop: int, bit_width: int) -> tuple[int, int]:
    """Return the byte offset and length of the groups covering positions ``[start, stop)``."""
    offset = start // IDS_PER_GROUP * bit_width
    return offset, -(-stop // IDS_PER_GROUP) * bit_width - offset
