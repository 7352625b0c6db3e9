"""Vectorized word splitting and hashing over byte spans, avoiding a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Spans use about 20x the memory of their text, so input is processed in slices of this size.
SPAN_SLICE_BYTES = 1 << 19

_MAX_VECTOR_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Spans:
    """Span `i` is `data[starts[i]:ends[i]]`. The spans of text `t` start at index `bounds[t]`."""

    data: bytearray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, translation: bytes | None = None) -> Spans:
        """Split binary texts on ASCII whitespace, after applying any byte `translation` table."""
        raw_texts = texts.to_pylist()
        data = bytearray(b" ").join([b"", *raw_texts, b" " * 8])
        data = data.translate(translation) if translation else data
        values = np.frombuffer(data, np.uint8)
        is_space = (values == 32) | (values - 9 < 5)
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        offsets = np.cumsum([0, *(len(text) + 1 for text in raw_texts)])
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * _HASH_MULTIPLIERS[0]
        for offset in range(0, _MAX_VECTOR_BYTES, 8):
            active_spans = np.flatnonzero(lengths > offset) if offset else slice(None)
            chunks = uint64_view[self.starts[active_spans] + offset]
            chunks &= _LOW_BYTE_MASKS.take(lengths[active_spans] - offset, mode="clip")
            hashes[active_spans] = _mix_hashes(chunks ^ hashes[active_spans])
        for span in np.flatnonzero(lengths > _MAX_VECTOR_BYTES):
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[span] : self.ends[span]]
            )
        return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values ^= values >> 30
        values *= multiplier
    values ^= values >> 31
    return values
