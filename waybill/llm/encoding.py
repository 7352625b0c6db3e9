"""Token ids from a `tokenizer.json`, for use inside tasks."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from waybill.llm.spans import SPAN_SLICE_BYTES, Spans
from waybill.llm.tasks import slice_batches
from waybill.llm.words import concat_ranges

_NUM_SLOTS = 1 << 21
_MAX_CACHED_WORDS = _NUM_SLOTS // 2
_MAX_CACHED_IDS = 1 << 23
_PUNCTUATION = "!#$%&*,.:;?"
_PROBE_TEXT = " It's  4 2\tCAFÉS\ndíaß\x0b\x0c\r " + " ".join(
    f"Word{2 * sign}" for sign in _PUNCTUATION
)
# From this first byte on, a UTF-8 character may be a mark that combines with the letter before.
_FIRST_MARK_BYTE = 0xCC
# Lower-case letters of Latin-1, in UTF-8, which need no normalizing and no further splitting.
_LETTERS_PATTERN = re.compile(rb"(?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++")


def byte_alphabet() -> list[str]:
    """The letter for each byte: itself if it is visible in Latin-1, else the next from U+0100."""
    spare = map(chr, range(256, 512))
    letters = map(chr, range(256))
    return [
        each if each.isprintable() and each != " " else next(spare) for each in letters
    ]


class Encoder:
    """Gives the ids of the tokenizers library, without begin or end tokens.

    If a probe shows that the tokenizer ignores white space and case and cuts off punctuation, it
    is asked only once for each word that this process meets, which is many times faster. The cache
    is a hash table of bounded size; the first words to fill it include the frequent ones.
    """

    def __init__(self, config: str):
        self._config = config
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all binary `texts`, end to end, and how many each has."""
        if self._tokenizer is None:
            self._load()
        parts = slice_batches(
            [pa.record_batch({"text": texts})], max_bytes=SPAN_SLICE_BYTES
        )
        encode = self._by_word if self._words_suffice else self._by_text
        ids, lengths = zip(*(encode(part["text"]) for part in parts), strict=True)
        return np.concatenate(ids), np.concatenate(lengths)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._config)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._hashes, self._places = np.zeros(_NUM_SLOTS, np.uint64), np.zeros(
            _NUM_SLOTS, np.int64
        )
        self._model, self._alphabet = self._tokenizer.model, byte_alphabet()
        self._ids, self._n_ids, self._n_words = (
            np.empty(2 * _MAX_CACHED_IDS, np.uint32),
            0,
            0,
        )
        probe = pa.array([_PROBE_TEXT.encode()])
        (whole, _), (by_word, _) = self._by_text(probe), self._by_word(probe)
        self._words_suffice = np.array_equal(whole, by_word)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_with_lengths(
            [self._text_ids(text) for text in texts.to_pylist()]
        )

    def _text_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _word_ids(self, word: bytes) -> list[int]:
        if not _LETTERS_PATTERN.fullmatch(word):
            return self._text_ids(word)
        spelled = word.decode("latin-1").translate(self._alphabet)
        return [token.id for token in self._model.tokenize(spelled)]

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_normalized_words(texts)
        hashes = words.hashes() | 1
        slots, found = self._look_up(hashes)
        # A place is where a word's ids start, above how many they are.
        places = self._places[slots]
        missing = np.flatnonzero(~found)

        _, firsts, copies = np.unique(
            hashes[missing], return_index=True, return_inverse=True
        )
        new = missing[firsts]
        spans = zip(words.starts[new].tolist(), words.ends[new].tolist(), strict=True)
        new_ids, lengths = _flatten_with_lengths(
            [self._word_ids(words.data[a:b]) for a, b in spans]
        )
        places[missing] = (
            (self._n_ids + np.cumsum(lengths) - lengths) << 32 | lengths
        )[copies]
        end = self._n_ids + len(new_ids)
        ids = self._ids if end <= len(self._ids) else np.resize(self._ids, end)
        ids[self._n_ids : end] = new_ids
        if self._n_words + len(new) <= _MAX_CACHED_WORDS and end <= _MAX_CACHED_IDS:
            # Of new words that met at one free slot, the others are left for another time.
            self._hashes[slots[new]], self._places[slots[new]] = (
                hashes[new],
                places[new],
            )
            self._n_ids, self._n_words = end, self._n_words + len(new)

        lengths = places & 0xFFFFFFFF
        per_text = np.diff(np.r_[0, np.cumsum(lengths)][words.bounds])
        return ids[concat_ranges(places >> 32, lengths)], per_text

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot that holds each hash or is free for it, and whether it holds it."""
        slots = (hashes >> 32).view(np.int64) & _NUM_SLOTS - 1
        held = self._hashes[slots]
        moving = np.flatnonzero((held != hashes) & (held != 0))
        while len(moving):
            slots[moving] = (slots[moving] + 1) % _NUM_SLOTS
            held[moving] = self._hashes[slots[moving]]
            moving = moving[(held[moving] != hashes[moving]) & (held[moving] != 0)]
        return slots, held == hashes


def _flatten_with_lengths(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain(*lists), np.uint32), np.fromiter(map(len, lists), np.int64)


def _split_normalized_words(texts: pa.Array) -> Spans:
    """Words in fewer forms: "Word," becomes "word" and ","."""
    words = Spans.between_spaces(texts)
    values = np.frombuffer(words.data, np.uint8)
    starts = words.starts
    capitals = starts[values[starts] - ord("A") < 26]
    values[capitals[values[capitals + 1] < _FIRST_MARK_BYTE]] |= 32

    signs = np.flatnonzero(values - ord("!") <= ord("?") - ord("!"))
    after_letter = (values[signs - 1] | 32) - ord("a") < 26
    cuts = signs[after_letter & np.isin(values[signs], list(_PUNCTUATION.encode()))]
    following = np.searchsorted(starts, cuts)
    return Spans(
        words.data,
        np.insert(starts, following, cuts),
        np.insert(words.ends, following - 1, cuts),
        words.bounds + np.searchsorted(following, words.bounds, "right"),
    )
