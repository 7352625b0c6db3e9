"""The words of a batch of texts as flat arrays, for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_ASCII_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word `i` is `vocabulary[codes[i]]` and stands in text `rows[i]`, in reading order."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def normalized(cls, texts: pa.Array) -> TokenizedTexts:
        """Runs of letters, marks and digits of any script, in lower case."""
        lower = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
        )
        validity, offsets, data = lower.buffers()
        spaced = pa.py_buffer(data.to_pybytes().translate(_ASCII_SEPARATORS_TO_SPACE))
        buffers = [validity, offsets, spaced]
        lists = pc.ascii_split_whitespace(
            pa.Array.from_buffers(lower.type, len(lower), buffers)
        )
        words = lists.flatten()
        rows = pc.list_parent_indices(lists).to_numpy()
        present = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(present).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows[present], len(texts)
        )

    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The unsigned 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of 31-bit numbers, in order, and how often each occurs."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )
