"""Test chunked token counting and encoding against reference tokenizers run on unchunked text."""

import base64
import hashlib
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers

from secondcart.llm import byte_bpe, queries
from secondcart.llm.chunks import ChunkingConfig, split_at_token_boundaries
from secondcart.llm.corpus import read_corpus_table
from secondcart.llm.token_counts import count_tokens
from secondcart.llm.vocabularies import vocabulary_path
from tests.llm.made_up import make_edge_case_rows, documents, make_random_text, table
from tests.support import assert_same_rows, get_sample_dir

SMALL_CHUNKS = ChunkingConfig(stride=128, overlap=96)


def make_chunk_boundary_rows():
    """Return rows with varied chunk boundaries and character runs exceeding the initial overlap."""
    texts = [make_random_text(seed, size) for seed in range(40) for size in (25, 700)]
    texts += [
        "ab " * 70 + char * 400 + " end" * 90 for char in ("z", " ", "\n", "7", "😀")
    ]
    texts += [
        "<|endoftext|>" * 60,
        *["x " * 200 + "y" * suffix_len for suffix_len in range(78, 84)],
    ]
    return [*make_edge_case_rows(), *enumerate(texts, 100)]


def make_reference_token_counter(path):
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(queries.ENCODING_RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_unchunked_counts(spark, name):
    path = vocabulary_path(name)
    token_counter = make_reference_token_counter(path)
    expected = [
        (i, len((text or "").encode()), token_counter(text or ""))
        for i, text in make_chunk_boundary_rows()
    ]
    result_df = count_tokens(
        documents(spark, make_chunk_boundary_rows()), path, SMALL_CHUNKS
    )
    assert_same_rows(result_df.collect(), expected)


def test_retries_only_unaligned_texts_with_larger_chunks(spark):
    def tokenize_on_spaces(texts, inner):
        for text in texts:
            space_offsets = [offset for offset, char in enumerate(text) if char == " "]
            yield zip(space_offsets, range(len(space_offsets))), len(space_offsets)

    texts = ["word " * 2000, "word " * 900 + "z" * 300 + " word" * 1040]
    docs_df = documents(spark, enumerate(texts)).select("doc_id", "text")
    chunks = (
        split_at_token_boundaries(docs_df, lambda: tokenize_on_spaces, SMALL_CHUNKS)
        .orderBy("chunk")
        .collect()
    )
    for doc_id, (text, n_chunks) in enumerate(zip(texts, [78, 13])):
        doc_chunks = [row for row in chunks if row.doc_id == doc_id]
        assert (
            len(doc_chunks) == n_chunks
            and "".join(row.piece for row in doc_chunks) == text
        )
        assert [row.n_units for row in doc_chunks] == [
            row.piece.count(" ") for row in doc_chunks
        ]


def test_chunked_encoding_matches_tiktoken_and_round_trips(spark, ranks_path, library):
    encoded_df = byte_bpe.encode(
        documents(spark, make_chunk_boundary_rows()), ranks_path, chunking=SMALL_CHUNKS
    )
    decoded_df = byte_bpe.decode(
        encoded_df.withColumn("kept_ids", encoded_df.ids), ranks_path
    )
    texts = [(doc_id, text or "") for doc_id, text in make_chunk_boundary_rows()]
    expected = [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    ]
    assert_same_rows(decoded_df.collect(), expected)


def test_round_trips_whitespace_run_too_long_for_tiktoken(spark, ranks_path):
    text = "start" + " " * 1_100_000 + "end"
    encoded_df = byte_bpe.encode(
        documents(spark, [(1, text)]), ranks_path, chunking=ChunkingConfig(2**19, 2**17)
    )
    assert byte_bpe.decode(encoded_df, ranks_path).first().decoded == text.encode()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, ranks_path, library):
    lead_byte_id = library.encode_single_token(b"\xc3")
    id_lists = [[lead_byte_id], [], None, [lead_byte_id, 10**6], [-1], [None]]
    encoded_df = table(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    actual = byte_bpe.decode(encoded_df, ranks_path).orderBy("doc_id").collect()
    assert [row.decoded for row in actual] == [b"\xc3", b"", b"", None, None, None]


def test_empty_input_returns_no_tokens(spark, ranks_path):
    empty_df = documents(spark, [])
    assert (
        count_tokens(empty_df, vocabulary_path(queries.COUNTING_TOKENIZER)).collect()
        == []
    )
    assert (
        byte_bpe.decode(byte_bpe.encode(empty_df, ranks_path), ranks_path).collect()
        == []
    )


def test_queries_match_reference_tokenizers_on_sample(spark, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = get_sample_dir("sf0.001")
    expected_counts = []
    expected_digests = []
    token_counter = make_reference_token_counter(
        vocabulary_path(queries.COUNTING_TOKENIZER)
    )
    for doc_id, text in (
        read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    ):
        ids = library.encode_ordinary(text)
        n_tokens = token_counter(text)
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 1024))
        expected_digests.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert_same_rows(
        queries.document_token_counts(spark, data_dir).collect(), expected_counts
    )
    assert_same_rows(
        queries.bpe_round_trip(spark, data_dir).collect(), expected_digests
    )
