"""Round-trip tests for text encoding and the token store against the reference tokenizer."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from wakeline.llm import tokenization
from wakeline.llm.queries import read_documents, stored_tokens
from wakeline.llm.token_store import Codec, TokenStore, train_codec, write_token_store
from wakeline.llm.tokenization import ID_DTYPE, DocumentEncoder, resolve_tokenizer_path

WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITE_SPACE,
    *" \n.,a" * 4,
    *"é\0à語😀'",
    "Bc",
    "'s",
    "12",
    "lengthy",
    "<|endoftext|>",
]


def encoded(encoder, texts):
    blocks = encoder.encode(pa.array(texts, pa.string()))
    return [
        doc_tokens.tolist()
        for _, ids, offsets in blocks
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]


def read_token_ids(row):
    return tuple(np.frombuffer(row.ids, ID_DTYPE).tolist())


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoded(encoder, texts) == [
        [*plain_ids(text), encoder.end_id] for text in texts
    ]


def test_uncached_words_encode_independently_of_adjacent_words(encoder, plain_ids):
    suffixes = [first + second for first in set(FRAGMENTS) for second in set(FRAGMENTS)]
    texts = [
        f" {stem}{suffix}"
        for suffix in sorted(suffixes)
        for stem in ("x", "żó", "\xa0", "7")
    ]
    assert encoded(encoder, texts) == [
        [*plain_ids(text), encoder.end_id] for text in texts
    ]


def test_word_cache_resets_when_full(spark, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenization, "_TABLE_SLOTS", 256)
    small_cache_encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), 3
    )
    for text in (generate_text(seed % 3, 150 * (seed % 4)) for seed in range(12)):
        assert encoded(small_cache_encoder, [text]) == [[*plain_ids(text), 3]]


def test_normalising_tokenizer_uses_full_text_encoding(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = ["Two  Words here", "", generate_text(1, 50)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoded(DocumentEncoder(spark, path, 3), texts) == [
        [*encoding.ids, 3] for encoding in expected
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, encoder, plain_ids):
    write_token_store(
        create_documents_df(spark, edge_case_rows(), clashing=True),
        str(tmp_path),
        encoder,
    )
    rows = TokenStore(spark, str(tmp_path)).read().orderBy("start").collect()
    expected = [
        (doc_id, (*plain_ids(text), encoder.end_id))
        for doc_id, text in edge_case_rows()
    ]
    assert Counter((row.doc_id, read_token_ids(row)) for row in rows) == Counter(
        expected
    )
    assert [row.doc_id for row in rows] == [
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        8,
        2**62,
        None,
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(read_token_ids(row)) for row in rows[:-1]),
    ]


def test_token_ids_wider_than_16_bits_round_trip(spark, tmp_path, plain_ids):
    wide_id_encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=70_000
    )
    token_store = write_token_store(
        create_documents_df(spark, [(1, "a few words")]), str(tmp_path), wide_id_encoder
    )
    assert read_token_ids(token_store.read().first()) == (
        *plain_ids("a few words"),
        70_000,
    )


def test_dictionary_improves_compression_of_short_documents(
    spark, tmp_path, encoder, medium_dir
):
    docs = read_documents(spark, medium_dir).where("n_chars < 1000")
    dict_store = write_token_store(docs, str(tmp_path / "trained"), encoder)
    no_dict_store = write_token_store(
        docs, str(tmp_path / "plain"), encoder, Codec(b"", 2)
    )
    sizes = [
        token_store.index().groupBy().sum("size").first()[0]
        for token_store in (dict_store, no_dict_store)
    ]
    assert sizes[0] < 0.8 * sizes[1]


def test_trains_dictionary_for_long_or_uniform_texts_but_not_tiny_corpus(
    spark, encoder
):
    corpora = [
        [(n, generate_text(n, 3000)) for n in range(40)],
        [(1, generate_text(1, 50_000))],
        [(1, "again and again")] * 9000 + [(2, "x" * 99_999)] * 9,
        [(1, "a few words")],
    ]
    has_dictionary = [
        bool(train_codec(create_documents_df(spark, rows), encoder).dictionary)
        for rows in corpora
    ]
    assert has_dictionary == [True, True, True, False]
    with pytest.raises(zstandard.ZstdError):
        train_codec(create_documents_df(spark, corpora[0]), encoder, dictionary_bytes=1)


def test_point_lookup_reads_only_requested_document(
    spark, tmp_path, encoder, plain_ids
):
    rows = [(n, generate_text(n, 30)) for n in range(100)]
    token_store = write_token_store(
        create_documents_df(spark, rows), str(tmp_path), encoder
    )
    entry = token_store.index().where("doc_id = 42").first()
    shard_path = tmp_path / "shards" / entry.shard
    content = shard_path.read_bytes()
    frame = content[entry.offset : entry.offset + entry.size]

    # Simulate corruption: wipe all other frames in the shard, then its dictionary hash too.
    shard_path.write_bytes(
        token_store.codec.fingerprint.ljust(entry.offset, b"\0") + frame
    )
    assert read_token_ids(token_store.read([42]).first()) == (
        *plain_ids(rows[42][1]),
        encoder.end_id,
    )
    shard_path.write_bytes(bytes(entry.offset) + frame)
    with pytest.raises(PythonException, match="another dictionary"):
        token_store.read([42]).collect()


def test_empty_input_writes_empty_store(spark, tmp_path, encoder):
    assert (
        write_token_store(create_documents_df(spark, []), str(tmp_path), encoder)
        .read()
        .count()
        == 0
    )


def test_query_summarises_stored_token_ids(spark, small_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_documents(spark, small_dir).select("doc_id", "text").collect()
    ):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, stored_tokens(spark, small_dir).collect())) == expected
