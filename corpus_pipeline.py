"""Pipeline from raw documents to packed training sequences: quality and language filters, dedup, mixing and packing.

Every stage takes a session, the output of the previous stage, and the input table directory. All stages but the last
preserve their input columns, regardless of name. Empty input yields empty output, and texts are never truncated.
``run`` returns the sequence layout (the position of every chunk), and ``build_training_sequences`` adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import language, mixing, packing, quality, recipe, simhash
from shelfwatch.sources.staging import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a neural network trained on the quality labels classifies as low quality.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. If there are no labels, all
    other rows are kept.
    """
    return quality.filter_by_quality(
        docs, recipe.train_quality_model(docs, sf_dir), recipe.DECISION_THRESHOLD
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the corpus's languages.

    A text is kept if one language clearly scores highest, or if similar languages tie and its fit to the best one is
    typical for that language. The model is trained on ``lang`` but scores only the text, so ``lang`` may be null.
    """
    return language.filter_by_language_confidence(
        docs, recipe.train_language_model(docs), recipe.MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate cluster.

    Null and blank texts form one cluster. Ties on id are broken by text and then by the remaining columns, ascending.
    Rows with a null id are always kept.
    """
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, reaches its target share of words.

    A document sampled twice appears as two identical rows. Documents with no words are dropped.
    """
    return mixing.mix_documents(docs, recipe.assign_source_weights(docs), recipe.MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row into training sequences, giving each duplicate its own ``copy`` number.

    A null text becomes a single end token.
    """
    return packing.with_copy_numbers(recipe.build_sequence_layout(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared staging directory."""
    docs = recipe.table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def build_training_sequences(
    spark: SparkSession, layout_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Build token sequences (sequence_id, ids, doc_ids, offsets) from the layout returned by ``run``."""
    return recipe.training_sequences(
        layout_df, recipe.read_text_table(spark, sf_dir, "documents")
    )
