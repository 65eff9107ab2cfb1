"""Pack tokenised documents into as few fixed-capacity training sequences as possible.

``split_into_pieces`` tokenises and splits documents, ``pack_pieces`` assigns the pieces to sequences, and
``assemble_sequences`` concatenates them. ``pack_pieces`` passes extra columns through, so a caller that needs only the
layout can drop the ids to avoid shuffling tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.linear_grouping import pack_lengths
from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.token_ids import Encoder
from shelfwatch.llm.workers import map_texts, distribute_library
from shelfwatch.operators.relational import aggregate
from shelfwatch.sources.staging import stage

# Token ids are stored as little-endian uint32, the format that trainers memory-map.
TOKEN_TYPE = np.dtype("<u4")

# Each shard is a random sample of the piece lengths, so packing it independently wastes less than one sequence.
PIECES_PER_SHARD = 16_384

_PIECES_TYPE = "array<struct<piece int, start long, length long, ids binary>>"


class DocumentSplitter:
    """Tokenises texts with a ``tokenizers`` file and splits each one into a list of pieces."""

    def __init__(self, tokenizer_file: str, capacity: int, end_id: int) -> None:
        self._encoder = Encoder(tokenizer_file)
        self._capacity = capacity
        self._end_id = end_id

    def pieces(self, texts: pa.Array) -> pa.Array:
        ids = self._encoder.ids(texts)
        terminated_ids = RaggedArray.of(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.lengths + 1
        )
        row_indices, piece_indices, piece_tokens = terminated_ids.cut(self._capacity)
        fields = {
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * self._capacity,
            "length": piece_tokens.lengths,
            "ids": piece_tokens.to_binary().cast(pa.binary()),
        }
        offsets = pa.array(
            row_indices.searchsorted(np.arange(len(texts) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and return (doc_id, piece, start, length, ids).

    ``ids`` holds ``TOKEN_TYPE`` bytes. Only documents longer than ``capacity`` are split, into full pieces and a
    remainder. A null or empty text yields just ``end_id``. Every input row counts as a document, including duplicates
    and rows with a null id, and an empty input returns no rows. Other columns are ignored.
    """
    pieces = map_texts(
        documents.sparkSession,
        DocumentSplitter(tokenizer_file, capacity, end_id).pieces,
        "text",
        _PIECES_TYPE,
    )
    return documents.select("doc_id", F.inline_outer(pieces))


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece (doc_id, piece, length, ...) a ``sequence_id`` and an ``offset``, contiguous from 0.

    Pieces are sharded by a hash of their input position, so key skew does not unbalance the shards, and each shard is
    packed by linear grouping. Length ties are broken by key, and each duplicate piece gets its own placement. Other
    columns are passed through, except ``sequence_id``, ``offset`` and ``shard``, which are overwritten.
    """
    distribute_library(pieces.sparkSession)
    row_hash = F.xxhash64(F.monotonically_increasing_id())
    pieces = stage(pieces.drop("sequence_id", "offset").withColumn("shard", row_hash))
    num_shards = pieces.count() // pieces_per_shard + 1
    sharded = pieces.withColumn("shard", F.pmod("shard", F.lit(num_shards)))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(key, "ascending") for key in ("doc_id", "piece", "length")]
        )
        bins, offsets = pack_lengths(shard["length"].to_numpy(), capacity)
        sequence_ids = bins * num_shards + shard["shard"][0].as_py()
        return shard.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    return sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{sharded.schema.toDDL()}, sequence_id long, offset long"
    )


def with_copy_numbers(packed: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index over the duplicates of each piece. It is null where ``doc_id`` is null."""
    window_spec = "PARTITION BY doc_id, piece, IF(doc_id IS NULL, sequence_id, NULL) ORDER BY sequence_id, offset"
    return packed.withColumn(
        "copy", F.expr(f"nvl2(doc_id, row_number() OVER ({window_spec}) - 1, NULL)")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the training sequences as (sequence_id, ids, doc_ids, offsets), with each document's start offset."""
    grouped = aggregate(
        packed,
        ["sequence_id"],
        parts="array_sort(collect_list(struct(offset, doc_id, ids)))",
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
