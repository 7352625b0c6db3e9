from __future__ import annotations

import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, sort_rows, generate_text
from waybill.llm import packing, queries
from waybill.llm.encoding import Encoder
from waybill.llm.packing import pack_documents, assemble_sequences
from waybill.session import CHECKPOINT_DIR_KEY

EDGE_CASE_TEXT = (
    "ΟΔΟΣ e \u0301 İ\xa0x y<|endoftext|>z <|startoftext|> IT'S 12,5\x1fq " + "w" * 3000
)
EDGE_CASE_TEXT += " <|ENDOFTEXT|> J\u030c, ÉTÉ!?. Straße, a×b. it's, A$$$"


@pytest.fixture(scope="module")
def vocabulary_file():
    return queries.get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture
def seeds_by_pass(monkeypatch):
    counts = []
    original_ask = packing._BM25Search._ask

    def record_seed_count(search, seeds, *args):
        counts.append(len(seeds))
        return original_ask(search, seeds, *args)

    monkeypatch.setattr(packing._BM25Search, "_ask", record_seed_count)
    return counts


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_every_token_appears_in_exactly_one_piece(scattered_spark, name):
    rows = [(n, generate_text(n, n % 60)) for n in range(200)] + [
        (300 + n, "a copy") for n in range(150)
    ]
    rows += [(500, generate_text(500, 30_000)), (501, EDGE_CASE_TEXT), *EDGE_CASE_ROWS]
    documents = make_corpus_df(scattered_spark, rows, ["shard", "offset"])
    tokenizer_path = queries.get_tokenizer_path(name)
    pieces = pack_documents(
        documents, tokenizer_path, 1, window=256, shard_bytes=40_000
    ).collect()

    encode = Tokenizer.from_file(tokenizer_path).encode
    tokenized = [
        (doc_id, encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(unpack_token_ids(piece.ids), piece.start)
    ) == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized
        for entry in enumerate(ids)
    )

    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and 4 * piece.length == len(piece.ids) > 0
        )
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) == 256
    assert all(
        length == 256 or sequence_id + 1 not in lengths
        for sequence_id, length in lengths.items()
    )
    assert (
        len({p.sequence_id >> 32 for p in pieces if 300 <= (p.doc_id or 0) < 450}) > 1
    )


@pytest.mark.parametrize("row", [(7, "the same row"), (None, None)])
def test_heavily_duplicated_row_does_not_skew_shards(
    scattered_spark, vocabulary_file, row
):
    documents = make_corpus_df(
        scattered_spark, [row] * 1000 + [(1, generate_text(1, 30))]
    )
    pieces = pack_documents(documents, vocabulary_file, 1, shard_bytes=40_000).filter(
        "start = 0"
    )
    rows_per_shard = Counter(piece.sequence_id >> 32 for piece in pieces.collect())
    assert rows_per_shard.total() == 1001 and max(rows_per_shard.values()) < 120


def test_cached_token_ids_match_reference_tokenizer(vocabulary_file):
    tokenizer = Tokenizer.from_file(vocabulary_file)
    encoder = Encoder(tokenizer.to_str())
    fragments = [
        *"Ja .,!'<é\n\u030c\u0307I",
        "'s",
        "<|endoftext|>",
        "Endoftext|>",
        "<|",
    ]

    @settings(
        deadline=None,
        derandomize=True,
        max_examples=500,
        suppress_health_check=[HealthCheck.too_slow],
    )
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments) | st.text()).map("".join), min_size=1
        )
    )
    def check(texts):
        ids, lengths = encoder.encode(pa.array(texts).cast(pa.binary()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    check()


def test_fills_windows_with_documents_matching_seed_topic(spark, vocabulary_file):
    topics = [
        "apple pear plum",
        "river lake sea",
        "iron gold tin",
        "red green blue",
        "cat dog fox",
    ]
    documents = make_corpus_df(
        spark, [(n, f"the {topics[n % 5]} of a kind") for n in range(20)]
    )
    pieces = pack_documents(documents, vocabulary_file, 1, window=32).collect()
    placements = sorted(
        (piece.sequence_id, piece.offset, piece.doc_id) for piece in pieces
    )
    assert placements == [
        (topic, 8 * n, topic + 5 * n) for topic in range(5) for n in range(4)
    ]
    repacked = pack_documents(documents.coalesce(1), vocabulary_file, 1, window=32)
    assert sort_rows(repacked.collect()) == sort_rows(pieces)


@pytest.mark.parametrize("candidates_at_once", [1, 1 << 22])
def test_retrieves_same_topic_documents_across_shards(
    scattered_spark, vocabulary_file, monkeypatch, candidates_at_once
):
    monkeypatch.setattr(packing, "_WINDOWS_PER_RUN", 1, raising=False)
    monkeypatch.setattr(
        packing, "_CANDIDATES_AT_ONCE", candidates_at_once, raising=False
    )
    documents = make_corpus_df(
        scattered_spark, [(n, f"the {100 + n % 50} of a kind") for n in range(200)]
    )
    pieces = pack_documents(
        documents, vocabulary_file, 1, window=32, shard_bytes=4096
    ).collect()
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: row.offset):
        windows[piece.sequence_id].append(piece.doc_id)
    assert sorted(windows.values()) == [
        list(range(topic, 200, 50)) for topic in range(50)
    ]


def test_each_neighbor_is_top_unused_bm25_match_across_shards(
    scattered_spark, vocabulary_file
):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(80)]
    zipf_weights = [1 / (n + 1) for n in range(80)]
    texts = [rng.choices(words, zipf_weights, k=rng.randint(3, 20)) for _ in range(80)]
    counts = np.array([[text.count(word) for word in words] for text in texts])
    doc_freqs = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log1p((len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    scores = (counts > 0) @ weights.T
    unused = np.ones(len(texts), bool)

    documents = make_corpus_df(scattered_spark, list(enumerate(map(" ".join, texts))))
    pieces = pack_documents(
        documents, vocabulary_file, 1, window=512, shard_bytes=10_000
    ).collect()
    for piece in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            assert scores[seed, piece.doc_id] == pytest.approx(
                scores[seed, unused].max(), abs=1e-4
            )
        unused[piece.doc_id] = False
    assert not unused.any()


def test_packed_documents_are_pruned_from_search(
    scattered_spark, vocabulary_file, monkeypatch
):
    documents = make_corpus_df(
        scattered_spark, [(n, f"the {100 + n % 8} of a kind") for n in range(32)]
    )
    rows_scanned = []
    map_in_arrow = type(documents).mapInArrow

    def record_row_count(df, func, schema):
        if "terms" in df.columns:
            rows_scanned.append(df.count())
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(documents), "mapInArrow", record_row_count)
    pieces = pack_documents(
        documents, vocabulary_file, 1, window=32, shard_bytes=4096
    ).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(32))
    assert len({(piece.sequence_id, piece.doc_id % 8) for piece in pieces}) == 8
    assert rows_scanned[0] == 32 and rows_scanned[-1] <= 8


def test_large_corpus_uses_more_seeds_per_pass_instead_of_more_passes(
    spark, vocabulary_file, seeds_by_pass
):
    texts = [
        f"{1000 + n} {5000 + n}" + " a" * n_filler
        for n_filler in (24, 22)
        for n in range(2048)
    ]
    pieces = pack_documents(
        make_corpus_df(spark, list(enumerate(texts))), vocabulary_file, 1, window=2
    )
    assert len(seeds_by_pass) == 2
    single_token_pieces = (
        pieces.filter("length = 1").orderBy("sequence_id", "offset").collect()
    )
    pairs = np.reshape(
        [piece.doc_id for piece in single_token_pieces], (-1, 2)
    ).tolist()
    assert sorted(pairs) == [[n, n + 2048] for n in range(2048)]


@pytest.mark.parametrize(
    ("limit", "value", "expected"),
    [
        ("_CANDIDATES_AT_ONCE", 16, [8, 2, 4, 2]),
        ("_SEED_BYTES_AT_ONCE", 3 * 512, [3, 3]),
    ],
)
def test_seed_batch_shrinks_under_candidate_contention_or_byte_limit(
    spark, vocabulary_file, seeds_by_pass, monkeypatch, limit, value, expected
):
    overrides = {
        "_USUAL_RUNS": 2,
        "_MANY_WINDOWS": 1,
        "_WINDOWS_PER_RUN": 1,
        limit: value,
    }
    for name, size in overrides.items():
        monkeypatch.setattr(packing, name, size)
    documents = make_corpus_df(spark, [(n, "a copy") for n in range(32)])
    pieces = pack_documents(documents, vocabulary_file, 1, window=12).collect()
    assert seeds_by_pass == expected
    assert sorted(piece.doc_id for piece in pieces) == list(range(32))
    assert list(Counter(piece.sequence_id for piece in pieces).values()) == [4] * 8


@pytest.mark.parametrize(("n_seeds", "share"), [(1, 1), (3, 0), (4096, 1)])
def test_bm25_scores_are_exact_regardless_of_term_density(monkeypatch, n_seeds, share):
    def pack_term_counts(counts):
        rows = [
            row[row > 0] << packing._TERM_BITS | np.flatnonzero(row) for row in counts
        ]
        return pa.array([row.astype("<u4").tobytes() for row in rows])

    monkeypatch.setattr(packing, "_DENSE_AT_ONCE", 1 << 15)
    rng = np.random.default_rng(0)
    zipf_weights = 1 / np.arange(1, 301)
    seeds = rng.poisson(share * (zipf_weights + zipf_weights[::-1]), (n_seeds, 300))
    stats = packing._CorpusStats(
        100, 900, 0, rng.integers(1, 100, packing._TERM_BUCKETS)
    )
    index = packing._InvertedIndex(pack_term_counts(seeds), stats)
    idf = stats.rarity(np.arange(300))
    for means in [zipf_weights, zipf_weights, zipf_weights[::-1], 0 * zipf_weights]:
        counts = rng.poisson(3 * means, (70, 300))
        lengths = counts.sum(axis=1)
        batch = pa.record_batch(
            {
                "terms": pack_term_counts(counts),
                "counts": [b""] * 70,
                "n_words": lengths,
            }
        )
        weights = idf * counts * 2.2 / (counts + stats.saturation(lengths)[:, None])
        assert np.array_equal(
            index.scores(batch), np.ceil(weights * 2**20) @ (seeds > 0).T
        )


def test_documents_and_pieces_pass_through_driver_in_bounded_batches(
    scattered_spark, vocabulary_file, monkeypatch
):
    documents = make_corpus_df(
        scattered_spark, [(n, f"the {100 + n % 4} of a kind") for n in range(200)]
    )
    monkeypatch.setattr(packing, "_TEXTS_AT_ONCE", 3, raising=False)
    monkeypatch.setattr(packing, "_PIECES_AT_ONCE", 64, raising=False)
    batch_sizes = []

    def spy_on(cls, name):
        method = getattr(cls, name)

        def record_batch_size(self, *args):
            result = method(self, *args)
            batch_sizes.append(len(args[0] if args else result))
            return result

        patch.setattr(cls, name, record_batch_size)

    with monkeypatch.context() as patch:
        spy_on(type(documents), "collect")
        spy_on(type(documents), "toArrow")
        spy_on(type(scattered_spark), "createDataFrame")
        pieces = pack_documents(
            documents, vocabulary_file, 1, window=400, shard_bytes=51_200
        )
    assert max(batch_sizes) <= 64
    ordered_pieces = pieces.orderBy("sequence_id", "offset").collect()
    assert [piece.doc_id for piece in ordered_pieces] == sorted(
        range(200), key=lambda n: n % 4
    )


def test_search_pass_reads_four_bytes_per_term_with_one_task_per_core(
    spark, vocabulary_file, monkeypatch
):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(4 * n_cores))
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    documents = make_corpus_df(
        session, [(n, "one two three two") for n in range(40 * n_cores)]
    )
    pass_stats = []
    map_in_arrow = type(documents).mapInArrow

    def record_first_pass(df, func, schema):
        if "terms" in df.columns and not pass_stats:
            sizes = {len(row.terms + row.counts) for row in df.collect()}
            pass_stats.append((df.rdd.getNumPartitions(), sizes))
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(packing, "_WINDOWS_PER_RUN", 1)
    monkeypatch.setattr(type(documents), "mapInArrow", record_first_pass)
    pack_documents(documents, vocabulary_file, 1, window=20, shard_bytes=4096)
    assert pass_stats == [(n_cores, {12})]


def test_large_shard_uses_small_row_groups_and_arrow_batches(
    spark, vocabulary_file, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    words_expr = "sequence(id, id + if(id < 300, 0, 5000))"
    documents = session.range(900).coalesce(1)
    documents = documents.selectExpr(
        "id AS doc_id", f"CAST({words_expr} AS string) AS text"
    )
    oversized_batches = spark.sparkContext.accumulator(0)
    row_group_sizes = []
    map_in_arrow = type(documents).mapInArrow
    original_conf = session.conf.getAll

    def record_input_sizes(df, func, schema):
        def track_batches(batches):
            for batch in batches:
                oversized_batches.add(batch.nbytes > 3 << 20)
                yield batch

        for metadata in map(pq.read_metadata, df.inputFiles()):
            row_group_sizes.extend(
                metadata.row_group(n).total_byte_size
                for n in range(metadata.num_row_groups)
            )
        return map_in_arrow(df, lambda batches: func(track_batches(batches)), schema)

    monkeypatch.setattr(type(documents), "mapInArrow", record_input_sizes)
    pieces = pack_documents(
        documents, vocabulary_file, 1, window=1 << 25, shard_bytes=1 << 25
    )
    assert sorted(piece.doc_id for piece in pieces.select("doc_id").collect()) == list(
        range(900)
    )
    assert sum(row_group_sizes) > 10 << 20
    assert (
        oversized_batches.value,
        [size for size in row_group_sizes if size > 5 << 20],
    ) == (0, [])
    assert session.conf.getAll == original_conf


def test_search_memory_is_bounded_for_many_short_texts(
    spark, vocabulary_file, monkeypatch
):
    documents = make_corpus_df(spark, [(n, "a copy") for n in range(8000)])
    high_memory_tasks = spark.sparkContext.accumulator(0)
    map_in_arrow = type(documents).mapInArrow

    def profile_search_memory(df, func, schema):
        def run_with_tracemalloc(batches):
            tracemalloc.start()
            yield from func(batches)
            high_memory_tasks.add(tracemalloc.get_traced_memory()[1] > 100 << 20)
            tracemalloc.stop()

        return map_in_arrow(
            df, run_with_tracemalloc if "terms" in df.columns else func, schema
        )

    monkeypatch.setattr(packing, "_WINDOWS_PER_RUN", 1)
    monkeypatch.setattr(type(documents), "mapInArrow", profile_search_memory)
    pieces = pack_documents(documents, vocabulary_file, 1, window=45).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(8000))
    assert high_memory_tasks.value == 0


def test_high_term_frequencies_are_not_truncated(spark, vocabulary_file):
    counts = {2: 16_382, 3: 16_383, 4: 20_000, 5: 30_000}
    rows = [(doc_id, "a " * n + "b " * (60_000 - n)) for doc_id, n in counts.items()]
    pieces = pack_documents(
        make_corpus_df(spark, [(1, "a"), *rows]), vocabulary_file, 1, window=1 << 20
    )
    assert [piece.doc_id for piece in pieces.orderBy("offset").collect()][:3] == [
        1,
        5,
        4,
    ]


def test_batched_top_k_matches_full_sort():
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 40, (500, 6)) * np.arange(6.0)
    doc_indices = rng.permutation(500)
    top_k = packing._TopK(n_seeds=6, depth=20)
    for start in range(0, 500, 7):
        top_k.add(scores[start : start + 7], doc_indices[start : start + 7])
    expected = [
        doc_indices[np.lexsort((doc_indices, -column))[:20]].tolist()
        for column in scores.T
    ]
    assert (~np.sort(top_k.keys())[:, ::-1] & 0xFFFFFFFF).tolist() == expected


@pytest.mark.parametrize(
    ("n_words", "last"), [(10, [320, 320, 1, 9, 9, 9, 9, 9]), (9, [320, 1])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, vocabulary_file, n_words, last
):
    pieces = pack_documents(
        make_corpus_df(spark, [(1, "a " * n_words)]), vocabulary_file, 1, window=8
    )
    rows = sorted(assemble_sequences(pieces, window=8, padding_id=9).collect())
    assert [unpack_token_ids(row.ids) for row in rows] == [[320] * 8, last]


def test_sample_corpus_is_fully_packed_with_little_padding(
    spark, medium_data, vocabulary_file
):
    encode = Tokenizer.from_file(vocabulary_file).encode
    texts = queries.table(spark, medium_data, "documents")["doc_id", "text"].collect()
    ids = {
        doc_id: [*encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    pieces = sorted(queries.packed_documents(spark, medium_data).collect())
    token_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (token_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert token_counts.total() > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_encoded_documents_use_less_storage_than_raw_text(
    spark, vocabulary_file, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    texts = [generate_text(n, 2000) for n in range(40)]
    pack_documents(
        make_corpus_df(session, list(enumerate(texts))),
        vocabulary_file,
        1,
        window=1 << 20,
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < 0.8 * len("".join(texts).encode())


def test_empty_input_returns_no_rows(spark, vocabulary_file):
    assert pack_documents(make_corpus_df(spark, []), vocabulary_file, 1).collect() == []
