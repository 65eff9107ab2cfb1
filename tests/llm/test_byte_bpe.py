import codecs
import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import byte_bpe, queries
from shelfwatch.llm.byte_bpe import SPLIT_PATTERN, ByteDecoder, ByteEncoder, read_ranks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_df,
    stored,
    to_sorted_tuples,
)

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    " ",
    " ",
    "a",
    "aa",
    "the",
    "'s",
    "'LL",
    "'",
    "0",
    "=",
    "é",
    "語",
    "😀",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
PIECE_SCHEMA = "doc_id long, piece int, ids binary"


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_encoding_matches(encoder, expected_ids, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).field("ids").to_pylist()
    assert [
        text[:40]
        for text, ids in zip(texts, actual, strict=True)
        if ids != packed(expected_ids(text))
    ] == []


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(tokenizer_dir / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(ranks):
    return ByteEncoder(ranks)


@pytest.fixture(scope="module")
def decoder(encoder):
    return ByteDecoder(encoder.tokenizer)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_encoding_matches_reference_ids_and_offsets_and_round_trips(
    encoder, decoder, expected_ids, texts
):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    decoded = decoder.decode(encoded.field("ids")).to_pylist()
    for text, encoded_row, decoded_row in zip(
        texts, encoded.to_pylist(), decoded, strict=True
    ):
        assert encoded_row["ids"] == packed(expected_ids(text))
        assert (
            list(zip(encoded_row["starts"], encoded_row["ends"]))
            == encoder.tokenizer.encode(text).offsets
        )
        assert decoded_row == {
            "decoded": text.encode(),
            "head_bytes": 0,
            "tail_bytes": 0,
        }


def test_encoding_matches_tiktoken_across_unicode_scripts(ranks, expected_ids):
    code_points = [
        *range(0x600),
        *range(0x2000, 0x2100),
        *range(0x600, 0xD800, 17),
        *range(0xE000, 0x34000, 17),
    ]
    texts = [
        f"{chr(code)}'s a{chr(code)} {chr(code)}{chr(code)}1" for code in code_points
    ]
    assert_encoding_matches(ByteEncoder(ranks), expected_ids, texts)


def test_encodes_long_pre_tokens_without_truncation(ranks, expected_ids):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=2**18))
    assert_encoding_matches(
        ByteEncoder(ranks),
        expected_ids,
        [letters, "a" * 10_001, "=" * 4097, " " * 99_999 + "x"],
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"ab ", k=rng.randint(2, 5))) for _ in range(60)}
    )
    ranks = SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(rng.sample(tokens, len(tokens)), 256)
    }
    texts = ["".join(rng.choices("aaabb ", k=rng.randint(1, 30))) for _ in range(300)]
    assert_encoding_matches(ByteEncoder(ranks), make_tiktoken_encoder(ranks), texts)


def test_supports_custom_vocabulary_and_pattern_that_spans_spaces_and_skips_text(
    tokenizer_dir,
):
    ranks = read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    pattern = r"\p{L}+ ?|\p{N}{1,3}|[.,]\s*"
    texts = [
        "",
        "Привет, мир 12345.\n\nYes! no",
        *(text[:999] for _, text, *_ in EDGE_CASE_DOCUMENTS if text),
    ]
    assert_encoding_matches(
        ByteEncoder(ranks, pattern), make_tiktoken_encoder(ranks, pattern), texts
    )


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        ByteEncoder({b"a": 0})


@given(st.text("aé語😀", max_size=6), st.integers(0, 24), st.integers(0, 24))
def test_detects_partial_utf8_characters_at_both_ends(text, start, length):
    byte_slice = text.encode()[start : start + length]
    (actual,) = (
        ByteDecoder(byte_bpe.build_tokenizer(SINGLE_BYTE_RANKS))
        .decode(pa.array([packed(list(byte_slice))]))
        .to_pylist()
    )
    stripped = byte_slice.lstrip(bytes(range(0x80, 0xC0)))
    _, consumed = codecs.utf_8_decode(stripped)
    assert actual == {
        "decoded": byte_slice,
        "head_bytes": len(byte_slice) - len(stripped),
        "tail_bytes": len(stripped) - consumed,
    }


def test_decode_handles_truncated_and_unknown_ids(spark, ranks, decoder):
    # Synthetic sequences: truncated mid-character at both ends, invalid UTF-8, unknown IDs, truncated mid-ID, and null.
    truncated, malformed = (
        packed([ranks[bytes([byte])] for byte in raw])
        for raw in ("語ok😀".encode()[1:-1], b"a\xe8b")
    )
    sequences = [
        truncated,
        malformed,
        packed([ranks[b"x"], 50_256, 2**32 - 1]),
        packed([ranks[b"the"]]) + b"\1",
        None,
    ]
    df = spark.createDataFrame(
        [(*row, "old") for row in enumerate(sequences)],
        "row int, ids binary, text string",
    )
    assert to_sorted_tuples(
        byte_bpe.decode(df, decoder).select("row", "head_bytes", "text", "tail_bytes")
    ) == [
        (0, 2, "ok", 3),
        (1, 0, "a�b", 0),
        (2, 0, "x��", 0),
        (3, 0, "the", 0),
        (4, 0, "", 0),
    ]


def test_decoded_pieces_of_any_length_concatenate_to_original_text(
    spark, ranks, decoder, expected_ids
):
    rng, texts, rows = random.Random(0), {}, []
    for doc_id in range(300):
        texts[doc_id], piece_size = "".join(
            rng.choices("a é語😀𐍈", k=rng.randint(1, 12))
        ), rng.randint(1, 5)
        ids = (
            expected_ids(texts[doc_id])
            if doc_id % 2
            else [ranks[bytes([byte])] for byte in texts[doc_id].encode()]
        )
        rows += [
            (doc_id, start // piece_size, packed(ids[start : start + piece_size]))
            for start in range(0, len(ids), piece_size)
        ]
    pieces_df = byte_bpe.decode_pieces(
        spark.createDataFrame(rows, PIECE_SCHEMA), decoder
    ).select("doc_id", "piece", "text")
    reconstructed = dict.fromkeys(texts, "")
    for doc_id, _, text in sorted(pieces_df.collect()):
        reconstructed[doc_id] += text
    assert reconstructed == texts


def test_decode_pieces_handles_duplicates_nulls_and_empty_input(spark, ranks, decoder):
    first_piece, second_piece = (
        packed([ranks[bytes([byte])] for byte in raw]) for raw in (b"a\xc3", b"\xa9b")
    )
    cases = [
        *[(1, 0, first_piece, "aé"), (1, 1, second_piece, "b")] * 2,
        (2, 0, first_piece, "a�"),
        (2, 1, None, ""),
        (None, 0, first_piece, "a�"),
        (None, 1, second_piece, "b"),
        (3, None, first_piece, "a�"),
    ]
    pieces_df = spark.createDataFrame(
        [case[:3] for case in cases], PIECE_SCHEMA
    ).selectExpr("*", "'extra' AS _sequel")
    result_df = byte_bpe.decode_pieces(pieces_df, decoder).select(
        "doc_id", "piece", "ids", "text", "_sequel"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [(*case, "extra") for case in cases]
    )
    assert byte_bpe.decode_pieces(pieces_df.limit(0), decoder).collect() == []


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_encode_decode_round_trips_every_row(
    spark, encoder, decoder, expected_ids, rows
):
    encoded_df = byte_bpe.encode(create_df(spark, rows), encoder)
    assert {"ids", "n_tokens", "starts", "encoded"} <= set(CONFLICTING_COLUMNS)
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    expected = [
        (doc_id, len(expected_ids(text)), packed(expected_ids(text)), text)
        for doc_id, text in texts
    ]
    assert to_sorted_tuples(
        byte_bpe.decode(encoded_df, decoder).select("doc_id", "n_tokens", "ids", "text")
    ) == to_sorted_tuples(expected)


def test_query_hashes_all_documents_in_one_pass_without_shuffle(
    spark, corpus_dir, expected_ids
):
    result_df = queries.token_round_trips(spark, corpus_dir)
    expected = []
    for doc_id, text in stored(corpus_dir, "documents")[["doc_id", "text"]].values:
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("mapped(") == 1 and "Exchange" not in plan
