"""Count byte-level BPE tokens with merges vectorized across all pre-tokens in a batch.

The distinct pre-tokens of a batch are concatenated into one symbol array. In each iteration, every
pre-token merges all occurrences of its lowest-ranked pair. A pre-token with no mergeable pairs is
removed from the array, and its remaining symbols are its tokens. No shuffle is required.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from waybill.llm.documents import replace_invalid_utf8
from waybill.llm.encoding import byte_alphabet
from waybill.llm.tasks import PortableBroadcast, slice_batches

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
# Pre-tokens are deduplicated per slice, so larger slices avoid more redundant merges.
_SLICE_BYTES = 16 << 20


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of each text under a byte-level BPE `tokenizer.json`.

    No BOS or EOS token is added and texts are not truncated. Each special token in a text counts
    as one token. Null and empty texts have 0 tokens. Rows are counted independently, regardless
    of id, and empty input produces an empty result.
    """
    merge_table = PortableBroadcast(
        documents.sparkSession, BPEMergeTable.from_file(tokenizer_path)
    )

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], max_bytes=_SLICE_BYTES
        )
        counts = [
            merge_table.value.count(batch["text"].to_pylist()) for batch in batches
        ]
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return documents.withColumn("n_tokens", count_tokens_udf(replace_invalid_utf8()))


@dataclass(frozen=True)
class BPEMergeTable:
    """BPE merge rules: sorted symbol `pairs`, their `ranks`, and the `merged` symbol per rank."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str) -> BPEMergeTable:
        """Load a `tokenizer.json`. Raise ValueError for unsupported options that affect counts."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        # Append a sentinel that matches no pair to keep binary search results in bounds.
        pairs = np.array(
            [*(vocab[a] << 32 | vocab[b] for a, b in merges), np.iinfo(np.int64).max]
        )
        order = np.argsort(pairs)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        return cls(
            byte_symbols=np.array([vocab[char] for char in byte_alphabet()]),
            pairs=pairs[order],
            ranks=order.astype(np.int32),
            merged=np.array([vocab[a + b] for a, b in merges], np.int64),
            special=tuple(sorted(special_tokens, key=len, reverse=True)),
        )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        special_pattern = regex.compile(
            "|".join(map(regex.escape, self.special)) or "(?!)"
        )
        pre_tokens, n_special = [], []
        for text in texts:
            segments = special_pattern.split(text)
            pieces = [piece for segment in segments for piece in _pre_tokenize(segment)]
            pre_tokens.append(pa.array(pieces, pa.large_string()))
            n_special.append(len(segments) - 1)
        encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        cum_counts = np.r_[
            0, np.cumsum(self._survivors(distinct)[encoded.indices.to_numpy()])
        ]
        return np.diff(cum_counts[np.cumsum([0, *map(len, pre_tokens)])]) + n_special

    def _survivors(self, pre_tokens: Sequence[bytes]) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        token_counts = lengths.copy()
        active_idx = np.arange(len(lengths))
        symbols = self.byte_symbols[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale_idx = np.flatnonzero(~is_last)
        while len(active_idx):
            ranks[stale_idx] = self._rank_of(symbols[stale_idx], symbols[stale_idx + 1])
            min_ranks = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            can_merge = min_ranks != _NO_MERGE
            token_counts[active_idx] = lengths
            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[merge_idx], is_last[merge_idx], keep_mask[merge_idx + 1] = (
                self.merged[ranks[merge_idx]],
                is_last[merge_idx + 1],
                False,
            )
            ranks[merge_idx] = _NO_MERGE
            changed_mask = np.zeros(len(symbols), bool)
            changed_mask[merge_idx] = changed_mask[merge_idx - 1] = True
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            stale_idx = np.flatnonzero(changed_mask[keep_mask] & ~is_last)
            active_idx = active_idx[can_merge]
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        return token_counts

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE
        )


def _pre_tokenize(text: str) -> list[str]:
    # Regex engines disagree on recently added Unicode letters, so fall back to the tokenizer's
    # own pre-tokenizer for texts with unassigned code points.
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return regex.findall(PRE_TOKEN_PATTERN, text)
    pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pieces]


def _drop_overlapping_merges(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run, so "aaa" merges its first two symbols."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    token_options = ["single_word", "lstrip", "rstrip"]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be counted")
