from __future__ import annotations

import sys

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, sort_rows, generate_text
from waybill.llm import queries
from waybill.llm.token_counts import BPEMergeTable, count_tokens

FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "aaa",
    "00",
    "=",
    "é",
    "世",
]


@pytest.fixture(scope="module")
def vocabulary_file():
    return queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def byte_pairs(vocabulary_file):
    return BPEMergeTable.from_file(vocabulary_file)


@pytest.fixture(scope="module")
def library_counts(vocabulary_file):
    encode = Tokenizer.from_file(vocabulary_file).encode
    return lambda texts: [
        len(encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_arbitrary_batches_match_reference_tokenizer(byte_pairs, library_counts, texts):
    assert list(byte_pairs.count(texts)) == library_counts(texts)


def test_unicode_splitting_matches_reference_tokenizer(byte_pairs, library_counts):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    samples = [f"{chr(code_point)}'s" for code_point in code_points]
    texts = [
        "".join(samples[start : start + 64]) for start in range(0, len(samples), 64)
    ]
    assert list(byte_pairs.count(texts)) == library_counts(texts)


def test_counts_tokens_in_edge_case_and_long_rows(
    spark, vocabulary_file, library_counts
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 100_000)),
        (2, "a" * 100_001),
        (3, " " * 5000),
    ]
    counts_df = count_tokens(make_corpus_df(spark, rows, ["n_tokens"]), vocabulary_file)
    expected = zip([row[0] for row in rows], library_counts([row[1] for row in rows]))
    assert sort_rows(counts_df.select("doc_id", "n_tokens").collect()) == sort_rows(
        expected
    )
    assert count_tokens(make_corpus_df(spark, []), vocabulary_file).collect() == []


def test_sample_corpus_matches_reference_tokenizer(spark, medium_data, library_counts):
    doc_ids, texts = zip(
        *queries.table(spark, medium_data, "documents")["doc_id", "text"].collect()
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, text, n_tokens in zip(doc_ids, texts, library_counts(texts))
    ]
    assert sort_rows(
        queries.document_tokens(spark, medium_data).collect()
    ) == sort_rows(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BPEMergeTable.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
