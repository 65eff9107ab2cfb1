"""Classifier for whether an Apple app tracks its users, trained on the apps that publish privacy labels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.analytics import features
from shelfwatch.functions import sql
from shelfwatch.models.splits import data_role
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.relational import aggregate, with_position
from shelfwatch.sources.staging import stage

# Categorical features are one-hot encoded by hashing, so unseen genres need no vocabulary. No feature can be null.
FEATURES = {
    "genre": "coalesce(string(primary_genre_id), '')",
    "rating": "coalesce(content_rating, '')",
    "paid": "double((price > 0) IS TRUE)",
    "log_reviews": "log1p(greatest(reviews, 0))",
    "log_size": "log1p(greatest(size, 0))",
    "stars": "least(greatest(score, 0), 5)",
    "log_languages": f"log1p({sql.length('languages')})",
    "has_website": "double((developer_website <> '') IS TRUE)",
}
_FIELDS = (
    "primary_genre_id",
    "content_rating",
    "price",
    "reviews",
    "size",
    "score",
    "languages",
    "developer_website",
)
HASH_BUCKETS = 2**12


def classify(apple_scraped: DataFrame) -> DataFrame:
    """Return each app with its ``data_role``, declared ``tracks`` label and predicted ``probability``."""
    apps = stage(
        select_valid(apple_scraped, "apple", *_FIELDS, features.PRIVACY_LABELS_COLUMN)
        .selectExpr(
            "*",
            f"IF({features.HAS_PRIVACY_LABELS}, {features.has_label(features.TRACKING_LABEL)}, NULL) AS tracks",
        )
        .selectExpr(
            "app_id",
            f"{data_role('tracks')} AS data_role",
            "tracks",
            *sql.aliased(FEATURES),
        )
    )
    vectors = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=HASH_BUCKETS
    ).transform(apps)
    train_df = vectors.filter("data_role = 'train'").selectExpr(
        "features", "double(tracks) AS label"
    )
    if train_df.isEmpty():
        return apps.select(
            "app_id", "data_role", "tracks", F.lit(0.5).alias("probability")
        )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    return model.transform(vectors).select(
        "app_id",
        "data_role",
        "tracks",
        vector_to_array("probability")[1].alias("probability"),
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the exact area under the ROC curve on the test set, or None unless it contains both classes."""
    test_df = predictions.filter("data_role = 'test'").select(
        "probability", "tracks", "app_id"
    )
    counts_by_score = aggregate(
        with_position(test_df, *test_df.columns, counting="NOT tracks"),
        ["probability"],
        positives="double(count_if(tracks))",
        negatives="double(count_if(NOT tracks))",
        below="min(position)",
    )
    u_statistic = "sum(positives * (below + negatives / 2))"
    return counts_by_score.selectExpr(
        f"try_divide({u_statistic}, sum(positives) * sum(negatives))"
    ).first()[0]
