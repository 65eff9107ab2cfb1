"""A genre classifier for both stores, trained on the titles and descriptions of Play apps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import sql
from shelfwatch.models.splits import data_role
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.relational import aggregate, lookup_join, union
from shelfwatch.sources.staging import stage

HASH_BUCKETS = 2**15

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_APP_KEY = ["store", "app_id"]

# Sentinel bucket that counts every word and has a weight for every genre.
_ALL_WORDS_BUCKET = -1
# Weights are fixed-point integers in this unit, so identical texts get identical scores in any summation order.
_WEIGHT_RESOLUTION = 1e-9
# Number of weights in an array that use as much memory as one row of a broadcast table.
_WEIGHTS_PER_ROW = 2


def _fit_weights(train_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return (bucket, genre, weight): the log ratio of a word's frequency overall to that in the genre's complement.

    The word-specific term is zero if a genre never uses the word, so only observed (bucket, genre) pairs are stored.
    """
    words = train_df.selectExpr("genre_id AS genre", "explode(words) AS bucket")
    counts = stage(aggregate(words, ["bucket", "genre"], uses="count(*)"))
    word_weights = counts.join(
        aggregate(counts, ["bucket"], total="sum(uses)"), "bucket"
    ).selectExpr("bucket", "genre", "ln((total + 1) / (total - uses + 1)) AS weight")
    (total_words,) = counts.selectExpr("coalesce(sum(uses), 0)").first()
    base_weights = aggregate(
        train_df, ["genre_id"], uses="sum(array_size(words))"
    ).selectExpr(
        f"{_ALL_WORDS_BUCKET} AS bucket",
        "genre_id AS genre",
        f"ln(1 - uses / {total_words + num_buckets}) AS weight",
    )
    return stage(
        union([word_weights, base_weights]).selectExpr(
            "bucket", "genre", f"bigint(weight / {_WEIGHT_RESOLUTION}) AS weight"
        )
    )


def _word_counts(apps: DataFrame) -> DataFrame:
    """Return (store, app_id, bucket, times) by run-length encoding each app's sorted words, which avoids a shuffle."""
    to_run_end = sql.lambda_expr(
        lambda word, index: f"IF({word} <=> get(words, {index} + 1), NULL, {index} + 1)",
        2,
    )
    to_run = sql.lambda_expr(
        lambda end, index: f"struct(words[{end} - 1], {end} - nvl(get(ends, {index} - 1), 0))",
        2,
    )
    runs = f"array_append(transform(ends, {to_run}), struct({_ALL_WORDS_BUCKET}, array_size(words)))"
    return (
        apps.selectExpr(*_APP_KEY, "sort_array(words) AS words")
        .selectExpr("*", f"array_compact(transform(words, {to_run_end})) AS ends")
        .selectExpr(*_APP_KEY, f"inline({runs}) AS (bucket, times)")
    )


def classify(
    play_scraped: DataFrame, apple_scraped: DataFrame, num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Return each valid document with its ``data_role`` and ``predicted_genre``, breaking ties by genre sort order.

    Complement naive Bayes trains in one pass and, unlike standard naive Bayes, is not biased towards large genres.
    The model is a table joined to the word counts, so it supports any number of genres.
    """
    tokens = f"regexp_extract_all(lower(concat_ws(' ', title, description)), {sql.literal(_WORD_PATTERN)}, 0)"
    hashed_words = f"{sql.transform(tokens, lambda word: f'pmod(hash({word}), {num_buckets})')} AS words"
    play = select_valid(
        play_scraped, "play", "title", "description", "genre_id"
    ).selectExpr(
        "'play' AS store",
        "app_id",
        f"{data_role('genre_id')} AS data_role",
        "genre_id",
        hashed_words,
    )
    apple = select_valid(apple_scraped, "apple", "title", "description").selectExpr(
        "'apple' AS store",
        "string(app_id) AS app_id",
        "'unlabelled' AS data_role",
        hashed_words,
    )
    apps = stage(union([play, apple]))
    weights = _fit_weights(apps.filter("data_role = 'train'"), num_buckets)
    # Aggregate to one row per bucket, so a single lookup returns a word's weights for all genres.
    by_bucket = aggregate(
        weights, ["bucket"], weights="collect_list(struct(genre, weight))"
    )
    weighted = lookup_join(
        _word_counts(apps),
        by_bucket,
        weights.count() // _WEIGHTS_PER_ROW,
        ["bucket"],
        "app_id",
    )
    weighted = weighted.selectExpr(*_APP_KEY, "times", "inline(weights)")
    scores = aggregate(weighted, [*_APP_KEY, "genre"], score="sum(times * weight)")
    predictions = aggregate(
        scores, _APP_KEY, predicted_genre="min_by(genre, struct(-score, genre))"
    )
    return stage(apps.drop("words").join(predictions, _APP_KEY, "left"))


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of test rows classified correctly, or None if there are no test rows."""
    return (
        predictions.filter("data_role = 'test'")
        .selectExpr("avg(int(predicted_genre <=> genre_id))")
        .first()[0]
    )
