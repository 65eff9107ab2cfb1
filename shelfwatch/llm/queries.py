"""Queries that run each operator on its full input table in ``data_dir`` using the production recipe settings."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import (
    byte_bpe,
    embedding_dedup,
    infilling,
    language,
    main_text,
    manifest,
    mixing,
    multi_index,
    quality,
    recipe,
    simhash,
    token_counts,
    toxicity,
)
from shelfwatch.llm.recipe import table, read_text_table
from shelfwatch.sources.staging import stage

# DuckDB equivalent of ``embedding_duplicates``. Compares all pairs, so it is only suitable for small tables.
EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b
        ON a.vec_id <> b.vec_id
        AND IF(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= {recipe.MIN_COSINE}
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""

# DuckDB equivalent of ``dataset_manifest``. Traverses from each leaf to its subtree root, then to the global root.
DATASET_MANIFEST_SQL = f"""
WITH RECURSIVE leaves AS (
    SELECT doc_id, lang, unnest([text, IF(checksum % 3 = 0, lowered, text)]) AS body, unnest([false, true]) AS tampered,
        [doc_id::VARCHAR, source, lang, n_chars::VARCHAR] AS fields
    FROM (
        SELECT *, translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS lowered,
            xor(4294967295, list_reduce(
                flatten([[(ord(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
                lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295)) AS checksum
        FROM documents
    )
), hashed AS (
    SELECT doc_id, lang, min(digest) FILTER (NOT tampered) AS leaf, min(digest) FILTER (tampered) AS found
    FROM (
        SELECT *, sha256(array_to_string(
            [coalesce(strlen(field) || ':' || field, '-') FOR field IN list_append(fields, body)], '')) AS digest
        FROM leaves
    )
    GROUP BY doc_id, lang
), lower_climb AS (
    SELECT doc_id, lang, leaf, row_number() OVER (PARTITION BY lang ORDER BY doc_id) - 1 AS place,
        count(*) OVER (PARTITION BY lang) AS nodes, true AS leads, leaf AS node, found, '' AS siblings
    FROM hashed
    UNION ALL
    SELECT doc_id, lang, leaf, place // 8, (nodes + 7) // 8, leads AND place % 8 = 0, sha256(run),
        sha256(run[:own] || found || run[own + 65:]), siblings || run[:own] || run[own + 65:]
    FROM (
        SELECT *, place % 8 * 64 AS own,
            string_agg(node, '' ORDER BY place) FILTER (leads) OVER (PARTITION BY lang, place // 8) AS run
        FROM lower_climb WHERE nodes > 1
    )
), upper_climb AS (
    SELECT doc_id, leaf, node AS subroot, dense_rank() OVER (ORDER BY lang NULLS FIRST) - 1 AS place,
        count(*) FILTER (leads) OVER () AS nodes, leads, node, found, siblings
    FROM lower_climb WHERE nodes = 1
    UNION ALL
    SELECT doc_id, leaf, subroot, place // 8, (nodes + 7) // 8, leads AND place % 8 = 0, sha256(run),
        sha256(run[:own] || found || run[own + 65:]), siblings || run[:own] || run[own + 65:]
    FROM (
        SELECT *, place % 8 * 64 AS own,
            string_agg(node, '' ORDER BY place) FILTER (leads) OVER (PARTITION BY place // 8) AS run
        FROM upper_climb WHERE nodes > 1
    )
)
SELECT doc_id, leaf, subroot, node AS root, sha256(siblings) AS proof_sha256, found AS folded_root,
    found = node AS verified
FROM upper_climb WHERE nodes = 1
"""

# DuckDB equivalent of ``infilled_documents``, computed from each text's token list.
INFILLED_DOCUMENTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n,
        [('0x' || substr(sha256('1:' || doc_id), 8 * number + 1, 8))::BIGINT FOR number IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        coalesce(array_to_string(units[:cuts[1]], ''), '') AS head,
        coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:], ''), '') AS tail,
        CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
             WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    IF(form = 'plain', NULL, length(head)) AS prefix_chars, IF(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""


def _with_predictions(scores: DataFrame, holdout: recipe.Holdout) -> DataFrame:
    predicted = (F.col("score") >= recipe.DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        holdout.column().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length limit."""
    tokenizer_path = recipe.resolve_tokenizer_file(
        recipe.COUNTING_TOKENIZER, tokenizer_dir
    )
    counts = token_counts.count_tokens(
        read_text_table(spark, data_dir, "documents"), tokenizer_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > recipe.TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents = read_text_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(
        documents, recipe.train_toxicity_model(documents, data_dir)
    )
    return _with_predictions(scores, recipe.TOXICITY_HOLDOUT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    documents = read_text_table(spark, data_dir, "documents")
    scores = quality.score_quality(
        documents, recipe.train_quality_model(documents, data_dir)
    )
    return _with_predictions(scores, recipe.QUALITY_HOLDOUT)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    articles = main_text.extract_main_text(read_text_table(spark, data_dir, "pages"))
    return articles.selectExpr("*", "bigint(length(text)) AS n_chars")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster, and whether deduplication keeps it."""
    clusters = embedding_dedup.cluster_embeddings(
        table(spark, data_dir, "embeddings"), recipe.MIN_COSINE
    )
    return clusters.selectExpr("*", "vec_id <=> component_id AS kept")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into as few training sequences as possible and return each piece's position."""
    return recipe.build_sequence_layout(
        read_text_table(spark, data_dir, "documents"), tokenizer_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sizes = stage(
        table(spark, data_dir, "documents").selectExpr(
            "doc_id", "source", f"{mixing.WORD_COUNT} AS size"
        )
    )
    plan = mixing.plan_mix(sizes, recipe.assign_source_weights(sizes), recipe.MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours (Euclidean, excluding self) of each embedding whose id is a multiple of 100."""
    embeddings = table(spark, data_dir, "embeddings")
    return multi_index.find_nearest_neighbours(
        embeddings,
        embeddings.filter(f"vec_id % {recipe.QUERY_SPACING} = 0"),
        recipe.NEIGHBOURS,
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id in its near-duplicate group."""
    documents = read_text_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        documents, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language, predicted from its text only, with its score and holdout flag."""
    documents = read_text_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        documents, recipe.train_language_model(documents)
    )
    return predictions.select(
        "doc_id",
        recipe.LANGUAGE_HOLDOUT.column().alias("held_out"),
        "lang_pred",
        "score",
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf, roots, proof digest and proof verification result.

    To exercise tamper detection, about a third of the proofs are checked against ASCII-lowercased text. These fail
    verification unless lowercasing leaves the text unchanged.
    """
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = manifest.leaf_digest(
        [lowercased if field == "text" else field for field in recipe.MANIFEST_FIELDS]
    )
    extra_columns = {
        "tampered": F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, tampered)
    }
    documents = read_text_table(spark, data_dir, "documents")
    entries = manifest.build_manifest(
        documents,
        recipe.MANIFEST_FIELDS,
        "lang",
        "doc_id",
        recipe.MANIFEST_SHAPE,
        extra_columns,
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    recomputed_root = manifest.folded_root(F.nvl("tampered", "leaf")).alias(
        "folded_root"
    )
    proofs = entries.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        recomputed_root,
    )
    return proofs.selectExpr("*", "folded_root = root AS verified")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle splits and format, with digests of the output and restored text."""
    infilled = infilling.fill_in_middle(
        read_text_table(spark, data_dir, "documents"), recipe.INFILLING
    )
    restored = infilling.restore_text(recipe.INFILLING.sentinels)
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    return infilled.withColumns(digests).drop("output")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, digests of its ids and decoded bytes, and characters covered."""
    encoder = byte_bpe.ByteEncoder(
        byte_bpe.read_ranks(
            recipe.resolve_tokenizer_file(recipe.ENCODING_RANKS_FILE, tokenizer_dir)
        )
    )
    documents = read_text_table(spark, data_dir, "documents")
    decoder = byte_bpe.ByteDecoder(encoder.tokenizer)
    return byte_bpe.encode(documents, encoder, check_with=decoder).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "nvl(try_element_at(ends, -1), 0L) AS covered_chars",
    )
