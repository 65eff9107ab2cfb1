"""Production recipe: settings and model training shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.llm import (
    infilling,
    language,
    manifest,
    mixing,
    packing,
    quality,
    toxicity,
)
from shelfwatch.operators.relational import salted_join, with_position
from shelfwatch.sources.scans import repartition_for_parsing


class Holdout(NamedTuple):
    """A hash-based fold of documents excluded from training and reserved for evaluation."""

    folds: int
    fold: int

    def column(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.fold
        )


TOXICITY_HOLDOUT = Holdout(4, 2)
QUALITY_HOLDOUT = Holdout(5, 0)
LANGUAGE_HOLDOUT = Holdout(3, 1)
DECISION_THRESHOLD = 0.3
MIN_LANGUAGE_SCORE = 0.5

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_COSINE = 0.95
NEIGHBOURS, QUERY_SPACING = 10, 100

MIX = mixing.MixConfig(total_share=1.5, max_epochs=2, min_source_blocks=1024)
SOURCE_WEIGHTS = (5, 2, 1)

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MANIFEST_SHAPE = manifest.Shape(fanout=8)
INFILLING = infilling.InfillingConfig(percent=90, spm_percent=20, unit="token", seed=1)
ENCODING_RANKS_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text processing, repartitioning it for more parallelism if enabled in the session."""
    return repartition_for_parsing(table(spark, data_dir, name))


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: Holdout
) -> DataFrame:
    return (
        table(spark, data_dir, "labels")
        .filter(~holdout.column())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def train_quality_model(documents: DataFrame, data_dir: str) -> quality.ByteNetwork:
    labels = _read_training_labels(
        documents.sparkSession, data_dir, "quality", QUALITY_HOLDOUT
    )
    return quality.fit_quality(documents, labels)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = _read_training_labels(
        documents.sparkSession, data_dir, "toxic", TOXICITY_HOLDOUT
    )
    return toxicity.fit_toxicity(documents, labels)


def train_language_model(documents: DataFrame) -> language.LanguageModel:
    return language.fit_language_model(documents.filter(~LANGUAGE_HOLDOUT.column()))


def assign_source_weights(df: DataFrame) -> DataFrame:
    """Return (source, weight), assigning ``SOURCE_WEIGHTS`` round-robin to sources in code point order, nulls last."""
    sources = with_position(
        df.selectExpr("source", "source IS NULL AS unnamed").distinct(),
        "unnamed",
        "source",
    )
    weight_expr = (
        f"{sql.array(map(str, SOURCE_WEIGHTS))}[int(position % {len(SOURCE_WEIGHTS)})]"
    )
    return sources.selectExpr("source", f"{weight_expr} AS weight")


def _tokenize_into_pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = resolve_tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def build_sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return packing.pack_pieces(
        _tokenize_into_pieces(documents, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    ).drop("shard")


def training_sequences(
    layout: DataFrame, documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build token sequences from a ``build_sequence_layout`` result using ``packing.assemble_sequences``.

    ``documents`` may be any table containing the layout's texts, such as the corpus before filtering and mixing.
    Pieces are joined on document id, piece index and checksum. An unmatched piece raises an error.
    """
    join_key_expr = "struct(doc_id, piece, ids_crc32) AS key"
    tokens = (
        _tokenize_into_pieces(documents, tokenizer_dir)
        .selectExpr(join_key_expr, "ids")
        .dropDuplicates(["key"])
    )
    joined = salted_join(
        layout.selectExpr("*", join_key_expr), tokens, ["key"], "sequence_id", "left"
    )
    missing_piece_error = (
        "raise_error(concat('no document has the piece ', to_json(key)))"
    )
    return packing.assemble_sequences(
        joined.withColumn("ids", F.expr(f"coalesce(ids, {missing_piece_error})"))
    )
