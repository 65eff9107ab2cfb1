import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm import queries
from shelfwatch.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    generate_text,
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
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return TokenCounter(tokenizer_file)


@pytest.fixture(scope="module")
def library_counts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
def test_counts_match_reference_tokenizer(counter, library_counts, texts):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == library_counts(
        texts
    )


def test_counts_match_reference_tokenizer_across_unicode_scripts(
    counter, library_counts
):
    code_points = [
        *range(0x600),
        *range(0x2000, 0x2100),
        *range(0x600, 0xD800, 37),
        *range(0xE000, 0x32000, 37),
    ]
    texts = [
        f"{chr(code)}'s a{chr(code)} {chr(code)}{chr(code)}1" for code in code_points
    ]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_long_pre_tokens_merge_left_to_right(counter, library_counts):
    texts = [
        "a" * 10_001,
        "=" * 4097,
        " " * 999 + "x",
        "0" * 333,
        generate_text(1, 3000).replace(" ", ""),
    ]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_counts_one_megabyte_pre_token_without_truncation(counter, library_counts):
    texts = ["".join(random.Random(0).choices(string.ascii_lowercase, k=2**20))]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(str(tokenizer_dir / "word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_counts_bytes_and_tokens_for_every_row(
    spark, tokenizer_file, library_counts, rows
):
    expected = [
        (doc_id, len((text or "").encode()), *library_counts([text]))
        for doc_id, text, *_ in rows
    ]
    assert to_sorted_tuples(
        count_tokens(create_df(spark, rows), tokenizer_file)
    ) == to_sorted_tuples(expected)


def test_query_counts_tokens_for_all_documents(spark, corpus_dir, library_counts):
    result = queries.document_token_counts(spark, corpus_dir).toPandas()
    result = stored(corpus_dir, "documents").merge(result, how="outer", validate="1:1")
    assert result.n_tokens.tolist() == library_counts(result.text)
    assert (result.over_limit == (result.n_tokens > 1024)).all()
