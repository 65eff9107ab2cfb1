"""Byte-level BPE encoding and decoding for a vocabulary of ranked byte strings.

The ``tokenizers`` library works on characters, so each byte is mapped to a printable character and the ranks are
converted to merge rules. Encoding returns token ids and their character offsets. Decoding inverts the byte mapping. A
token may contain only part of a character, so bytes are concatenated before they are decoded as UTF-8.
"""

from __future__ import annotations

import base64
import itertools
import math
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from shelfwatch.llm.packing import TOKEN_TYPE
from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.texts import (
    WordCache,
    blocks,
    dictionary_encode,
    split_words_with_whitespace,
)
from shelfwatch.llm.token_counts import build_byte_alphabet
from shelfwatch.llm.workers import map_blocks, map_texts
from shelfwatch.operators.relational import aggregate

# The standard pre-tokenization pattern for byte-level BPE. Merges are applied to each match separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Limit the input size per call, because ``tokenizers`` needs on the order of a hundred bytes of memory per input byte.
_BYTES_PER_CALL = 2**16

_ENCODED_SCHEMA = "ids binary, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "decoded binary, head_bytes int, tail_bytes int"
_MAX_UTF8_BYTES = 4
# UTF-8 sequence length by leading byte; 0 for continuation bytes.
_UTF8_LENGTH_BY_BYTE = np.repeat(
    [1, 0, 1, 2, 3, 4, 1], np.diff([0, 0x80, 0xC0, 0xC2, 0xE0, 0xF0, 0xF5, 0x100])
)


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order until two parts remain or no merge applies, and return the parts."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf)
            for left, right in itertools.pairwise(parts)
        ]
        if min(pair_ranks) == math.inf:
            break
        index = pair_ranks.index(min(pair_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def build_tokenizer(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a tokenizer that looks up each match of ``pattern``, falling back to merging its lowest-ranked pairs.

    Ranks do not specify merge pairs. However, wherever a token forms, its bytes merge exactly as they would in
    isolation, so the only pair that can produce it is the last pair left when merging its own bytes.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must rank every single byte")
    byte_to_char = build_byte_alphabet()
    token_strings = {
        token: token.decode("latin-1").translate(byte_to_char)
        for token in sorted(ranks, key=ranks.get)
    }
    last_merges = (_find_last_merge(token, ranks) for token in token_strings)
    merges = [
        (token_strings[parts[0]], token_strings[parts[1]])
        for parts in last_merges
        if len(parts) == 2
    ]
    tokenizer = Tokenizer(
        models.BPE(
            {token_strings[token]: ranks[token] for token in ranks},
            merges,
            ignore_merges=True,
        )
    )
    regex_split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([regex_split, byte_level])
    return tokenizer


class ByteEncoder:
    """Encodes Arrow batches, tokenizing each distinct word only once. No string is treated as a special token."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.tokenizer = build_tokenizer(ranks, pattern)
        # Matches of the standard pattern never extend from a word into the following whitespace, so words can be
        # tokenized independently. With any other pattern, each text is treated as a single word.
        self._by_word = pattern == SPLIT_PATTERN
        self._cached_tokens = WordCache(self._tokens)

    def _tokens(self, words: pa.Array) -> pa.Array:
        """Return a flattened list of (id, start, end) token triples for each word."""
        tokens = [np.empty((0, 3), np.int32)]
        token_counts = np.zeros(len(words), np.int64)
        for block in blocks(words, _BYTES_PER_CALL):
            batch = words[block].to_pylist()
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.fromiter(
                itertools.chain.from_iterable(encoding.offsets), np.int32
            ).reshape(-1, 2)
            tokens.append(np.column_stack([np.array(encoding.ids, np.int32), offsets]))
            token_counts[block] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return RaggedArray.of(
            np.concatenate(tokens).ravel(), 3 * token_counts
        ).to_lists()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a struct of (ids, starts, ends)."""
        words, word_indices = (
            split_words_with_whitespace(texts)
            if self._by_word
            else dictionary_encode(texts, [1] * len(texts))
        )
        words = words.cast(pa.string())
        flat_tokens = RaggedArray.from_lists(self._cached_tokens(words))
        word_tokens = RaggedArray(
            flat_tokens.values.reshape(-1, 3), flat_tokens.offsets // 3
        )
        tokens = word_indices.substituted(word_tokens)

        word_starts = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(words).to_numpy()[word_indices.values])]
        )
        starts_in_text = word_starts[:-1] - np.repeat(
            word_starts[word_indices.offsets[:-1]], word_indices.lengths
        )
        shifts = np.repeat(
            starts_in_text.astype(np.int32), word_tokens.lengths[word_indices.values]
        )
        ids, starts, ends = tokens.values.T
        spans = [
            RaggedArray(positions + shifts, tokens.offsets).to_lists()
            for positions in (starts, ends)
        ]
        packed_ids = (
            RaggedArray(ids.astype(TOKEN_TYPE), tokens.offsets)
            .to_binary()
            .cast(pa.binary())
        )
        return pa.StructArray.from_arrays(
            [packed_ids, *spans], ["ids", "starts", "ends"]
        )


def _count_partial_char_bytes(byte_rows: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Count each row's leading UTF-8 continuation bytes and the bytes of its incomplete trailing character."""
    window_size = _MAX_UTF8_BYTES - 1
    row_indices = np.arange(len(byte_rows))
    head_char_lengths = _UTF8_LENGTH_BY_BYTE[
        byte_rows.windows(
            row_indices, np.zeros_like(row_indices), window_size, padding=0
        )
    ]
    tail_sizes = np.minimum(byte_rows.lengths, window_size)
    tail_char_lengths = _UTF8_LENGTH_BY_BYTE[
        byte_rows.windows(
            row_indices, byte_rows.lengths - tail_sizes, window_size, padding=0x80
        )
    ]
    last_char_start = window_size - 1 - (tail_char_lengths[:, ::-1] > 0).argmax(axis=1)
    expected_bytes = tail_char_lengths[row_indices, last_char_start]
    actual_bytes = tail_sizes - last_char_start
    tail_bytes = np.where(
        (expected_bytes > 0) & (actual_bytes < expected_bytes), actual_bytes, 0
    )
    return np.cumprod(head_char_lengths == 0, axis=1).sum(
        axis=1, dtype=np.int32
    ), tail_bytes.astype(np.int32)


class ByteDecoder:
    """Maps the token ids of a byte-level tokenizer back to bytes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(build_byte_alphabet())
        }
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in tokenizer.get_vocab().items()
        }
        # The extra last entry is the fallback for all ids beyond the vocabulary.
        tokens = [
            id_to_bytes.get(token_id, "\N{REPLACEMENT CHARACTER}".encode())
            for token_id in range(max(id_to_bytes) + 2)
        ]
        self._tokens = RaggedArray.from_strings(pa.array(tokens))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode ids packed as ``TOKEN_TYPE`` bytes into structs of (decoded, head_bytes, tail_bytes)."""
        id_bytes = RaggedArray.from_strings(packed_ids)
        ids = RaggedArray(
            np.minimum(id_bytes.values.view(TOKEN_TYPE), len(self._tokens) - 1),
            id_bytes.offsets // TOKEN_TYPE.itemsize,
        )
        decoded_bytes = ids.substituted(self._tokens)
        fields = [
            decoded_bytes.to_binary().cast(pa.binary()),
            *_count_partial_char_bytes(decoded_bytes),
        ]
        return pa.StructArray.from_arrays(
            fields, ["decoded", "head_bytes", "tail_bytes"]
        )


def _round_trip(
    texts: pa.Array, encoder: ByteEncoder, decoder: ByteDecoder
) -> pa.Array:
    encoded = encoder.encode(texts)
    decoded = decoder.decode(encoded.field("ids")).field("decoded")
    return pa.StructArray.from_arrays(
        [*encoded.flatten(), decoded], [*encoded.type.names, "decoded"]
    )


def encode(
    documents: DataFrame, encoder: ByteEncoder, check_with: ByteDecoder | None = None
) -> DataFrame:
    """Encode each ``text`` in full and return (doc_id, n_tokens, ids, starts, ends), with ids as ``TOKEN_TYPE`` bytes.

    Starts and ends are code point offsets; tokens that share a character all include it in their span. A null or empty
    text has no tokens. Each input row produces one output row, even if it is a duplicate or has no id, so empty input
    gives empty output. Other columns are ignored. There is no shuffle, and executors do not need the rank file.

    With ``check_with``, the ids are also decoded into ``decoded`` in the same pass, avoiding a second worker per task.
    """
    encode_fn = encoder.encode
    schema = _ENCODED_SCHEMA
    if check_with:
        encode_fn = partial(_round_trip, encoder=encoder, decoder=check_with)
        schema = f"{_ENCODED_SCHEMA}, decoded binary"
    encoded = map_texts(documents.sparkSession, encode_fn, "text", schema).alias(
        "encoded"
    )
    token_count_expr = f"length(encoded.ids) DIV {TOKEN_TYPE.itemsize} AS n_tokens"
    return documents.select("doc_id", encoded).selectExpr(
        "doc_id", token_count_expr, "encoded.*"
    )


def decode(sequences: DataFrame, decoder: ByteDecoder) -> DataFrame:
    """Decode each row's ``ids``, adding the exact bytes as ``decoded`` and their UTF-8 string as ``text``.

    Ids sliced from a longer sequence may start or end mid-character. Those bytes are counted in ``head_bytes`` and
    ``tail_bytes`` and excluded from the text; ``decode_pieces`` reassembles them across adjacent rows. Other invalid
    UTF-8 and out-of-vocabulary ids decode to U+FFFD. Null ``ids`` are treated as empty, and a truncated last id is
    ignored. Existing columns with these four names are overwritten, and all others are kept. There is no shuffle.
    """
    ids = F.expr(
        f"nvl(substr(ids, 1, length(ids) - length(ids) % {TOKEN_TYPE.itemsize}), X'')"
    )
    decoded_df = sequences.withColumn(
        "decoded",
        map_blocks(sequences.sparkSession, decoder.decode, _DECODED_SCHEMA, ids),
    )
    trimmed_expr = (
        "substr(decoded, head_bytes + 1, length(decoded) - head_bytes - tail_bytes)"
    )
    fields = {
        name: F.col("decoded")[name] for name in ("decoded", "head_bytes", "tail_bytes")
    }
    return decoded_df.withColumns(fields).withColumn(
        "text", F.expr(f"make_valid_utf8(string({trimmed_expr}))")
    )


def decode_pieces(
    pieces: DataFrame, decoder: ByteDecoder, sequence_keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode split sequences so that concatenating ``text`` per ``sequence_keys``, in ``piece`` order, gives the full text.

    Pieces must be numbered consecutively. A split character is assigned to the ``text`` of the piece where it starts.
    It decodes to U+FFFD if the next three pieces do not complete it, or if the piece's key contains a null. Each input
    row produces one output row, even if it is a duplicate. Only the few head bytes are aggregated, never full sequences.
    """
    decoded_df = decode(pieces, decoder)
    steps = range(1, _MAX_UTF8_BYTES)
    heads_df = decoded_df.filter("head_bytes > 0").selectExpr(
        *sequence_keys,
        "piece",
        "substr(decoded, 1, head_bytes) AS _head",
        f"explode(sequence(1, {steps[-1]})) AS _step",
    )
    ordered_heads = ", ".join(
        f"nvl(min(_head) FILTER (WHERE _step = {step}), X'')" for step in steps
    )
    join_keys = [*sequence_keys, "piece"]
    continuations_df = aggregate(
        heads_df.withColumn("piece", F.expr("piece - _step")),
        join_keys,
        _sequel=f"concat({ordered_heads})",
    )
    extended_tail = F.concat(
        F.expr("substr(decoded, -tail_bytes)"),
        F.nvl(continuations_df["_sequel"], F.lit(b"")),
    ).cast("string")
    completed_char = F.when(
        F.col("tail_bytes") > 0, F.make_valid_utf8(extended_tail).substr(1, 1)
    ).otherwise("")
    return (
        decoded_df.join(continuations_df, join_keys, "left")
        .withColumn("text", F.concat("text", completed_char))
        .drop(continuations_df["_sequel"])
    )
