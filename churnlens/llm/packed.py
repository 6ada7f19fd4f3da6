"""Many small numbers in one byte string, so that a shuffle moves them as one value."""

from __future__ import annotations

import numpy as np

# Numbers, or bytes of them, handled at once; each needs some 40 bytes of memory meanwhile.
_PIECE = 1 << 18


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers from 0 as bytes of seven bits each, the top bit set on all but a number's last."""
    return b"".join(_pack(numbers[k:k + _PIECE]) for k in range(0, len(numbers), _PIECE))


def _pack(numbers: np.ndarray) -> bytes:
    sizes = np.ones(len(numbers), dtype=np.int64)
    for bits in (7, 14, 21, 28):
        sizes += numbers >= 1 << bits
    begin = np.cumsum(sizes) - sizes
    out = np.empty(sizes.sum(), dtype=np.uint8)
    for k in range(sizes.max(initial=0)):
        longer = sizes > k
        out[begin[longer] + k] = (numbers[longer] >> 7 * k & 127) | np.where(sizes[longer] > k + 1, 128, 0)
    return out.tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers of :func:`pack_numbers`."""
    data = np.frombuffer(packed, np.uint8)
    found, begin = [np.empty(0, np.int32)], 0
    while begin < len(data):
        # A piece ends with a number's last byte; no number has more than five.
        end = min(begin + _PIECE, len(data))
        end -= int(np.argmax(data[max(begin, end - 5):end][::-1] < 128))
        found.append(_unpack(data[begin:end]))
        begin = end
    return np.concatenate(found)


def _unpack(data: np.ndarray) -> np.ndarray:
    end = np.flatnonzero(data < 128)
    begin = np.concatenate(([0], end + 1))[:-1]
    end -= begin
    numbers = np.zeros(len(end), dtype=np.int32)
    for k in range(end.max(initial=-1) + 1):
        longer = np.flatnonzero(end >= k)
        numbers[longer] |= (data[begin[longer] + k] & 127).astype(np.int32) << 7 * k
    return numbers
