"""Encode full texts as token ids using ``tokenizers``, with fast paths for tokenizers that discard whitespace.

Such tokenizers encode words independently, so each distinct word is encoded only once. The library spends most of its
time tracking offsets, which are not needed here, so ordinary words are passed directly to its normaliser and model.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.texts import WordCache, dictionary_encode, split_words
from shelfwatch.llm.token_counts import build_byte_alphabet

_ID_LIST_TYPE = pa.list_(pa.uint32())
_ENCODE_BATCH_SIZE = 64

# Visible characters up to and including Cyrillic, which are classified consistently across Unicode versions.
_ORDINARY_WORD_PATTERN = r"^[!-~\x{a1}-\x{52f}]+$"


def _get_pre_token_pattern(config: dict) -> regex.Pattern | None:
    """Return the regex that matches the tokenizer's pre-tokens, or None if there is none or it keeps whitespace."""
    match config["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (
            config["normalizer"]
            and "".join(regex.findall(pattern, "a b  1\t.\n")) == "ab1."
        ):
            return regex.compile(pattern)
    return None


class Encoder:
    """Encodes text as token ids without added tokens, truncation or padding."""

    def __init__(self, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_bytes())
        self._tokenizer = Tokenizer.from_str(
            json.dumps(config | {"truncation": None, "padding": None})
        )
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._pattern = _get_pre_token_pattern(config)
        self._cached_word_ids = self._pattern and WordCache(self._word_ids)

    def _library_ids(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _ordinary_ids(self, words: pa.Array) -> pa.Array:
        normalized = self._tokenizer.normalizer.normalize_str(
            " ".join(words.to_pylist())
        ).split(" ")
        if len(normalized) != len(words):
            return self._library_ids(words)
        pre_tokens = pa.array(
            map(self._pattern.findall, normalized),
            pa.list_(pa.string()),
            size=len(normalized),
        )
        distinct, indices = dictionary_encode(
            pre_tokens.flatten().cast(pa.binary()),
            pre_tokens.value_lengths().to_numpy(),
        )
        tokenize = self._tokenizer.model.tokenize
        alphabet = build_byte_alphabet()
        encoded = (
            pre_token.decode("latin-1").translate(alphabet)
            for pre_token in distinct.to_pylist()
        )
        ids = pa.array(
            ([token.id for token in tokenize(piece)] for piece in encoded),
            _ID_LIST_TYPE,
            size=len(distinct),
        )
        return indices.substituted(RaggedArray.from_lists(ids)).to_lists()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_ordinary = pc.match_substring_regex(words, _ORDINARY_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for special_token in self._specials:
            is_ordinary &= ~pc.match_substring(
                words, special_token, ignore_case=True
            ).to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                self._library_ids(words.filter(~is_ordinary)),
                self._ordinary_ids(words.filter(is_ordinary)),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_ordinary, kind="stable")))

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if self._pattern is None:
            return RaggedArray.from_lists(self._library_ids(texts))
        words, indices = split_words(texts)
        return indices.substituted(RaggedArray.from_lists(self._cached_word_ids(words)))
