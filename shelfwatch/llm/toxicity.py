"""A toxicity classifier: gradient-boosted trees over a few dense features, with isotonic calibration.

Features are the densities of insults and learned toxic terms, how often they occur near a second-person pronoun,
and the rates of capitals, punctuation and obfuscated spelling. To avoid leakage, each stage is fitted on rows unseen
by the previous stage: the trees use out-of-fold lexicon features, and the calibration uses a held-out fold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.labelled import sample_labelled_documents, deduplicate_sample
from shelfwatch.llm.lexicon import Lexicon, learn_lexicons, normalize_words
from shelfwatch.llm.ragged import RaggedArray, spans
from shelfwatch.llm.texts import split_words
from shelfwatch.llm.workers import map_texts
from shelfwatch.operators.relational import union
from shelfwatch.sources.staging import stage

# Common English insults, which provide a signal even when few documents are labelled.
INSULTS = (
    "asshole bastard bitch clown creep disgusting dumb fool fuck garbage hate idiot imbecile jerk loser moron "
    "pathetic scum shit stupid trash ugly useless worthless"
).split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours youre yourself u ur tu toi ton tes vous votre du dich dir dein deine euch tú usted ustedes"
).split()

# Terms are counted at or above each strength threshold, so the trees can learn how to weight weaker terms.
STRENGTHS = (0.4, 0.55, 0.7, 0.85)
PROXIMITY_WINDOW_WORDS = 5
NUM_FOLDS = 4

_OBFUSCATED_WORD_PATTERN = r"\pL[0-9@$!*#]+\pL|^(\pL[-._*]){3}"


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The lexicon, trees and calibration are fitted on at most ``max_rows`` labelled documents."""

    max_rows: int = 12_000
    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.3
    seed: int = 0


def _filter_by_proximity(
    positions: np.ndarray, is_target: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the word ``positions`` that have a target word within the proximity window in the same text."""
    window = np.clip(
        positions[:, None]
        + np.arange(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1),
        0,
        len(row_ids) - 1,
    )
    return positions[
        (is_target[window] & (row_ids[window] == row_ids[positions, None])).any(axis=1)
    ]


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute the features of each full text, keyed by feature name."""
    words, indices = split_words(texts)
    normalized = normalize_words(words)
    row_ids = indices.rows

    def per_occurrence(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[indices.values]

    def sum_per_text(values: pa.Array) -> np.ndarray:
        return indices.sums(per_occurrence(values))

    def density(selection: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids[selection], minlength=len(texts)) / indices.lengths

    is_insult = per_occurrence(pc.is_in(normalized, pa.array(INSULTS)))
    is_second_person = per_occurrence(
        pc.is_in(normalized, pa.array(SECOND_PERSON_WORDS))
    )
    strengths = np.maximum(
        lexicon.strength_of(normalized)[indices.values], is_insult * STRENGTHS[1]
    )
    char_counts = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    features = {
        "insult_density": density(is_insult),
        "strongest_term": np.maximum.reduceat(strengths, indices.offsets[:-1]),
        "second_person_density": density(is_second_person),
        "aimed_term_density": density(
            _filter_by_proximity(
                np.flatnonzero(strengths >= STRENGTHS[1]), is_second_person, row_ids
            )
        ),
        "capital_rate": sum_per_text(pc.count_substring_regex(words, r"\p{Lu}"))
        / char_counts,
        "punctuation_rate": sum_per_text(pc.count_substring_regex(words, r"[\pP\pS]"))
        / char_counts,
        "exclamation_rate": sum_per_text(pc.count_substring(words, "!")) / char_counts,
        "obfuscation_rate": density(
            per_occurrence(pc.match_substring_regex(words, _OBFUSCATED_WORD_PATTERN))
        ),
    }
    for threshold in STRENGTHS:
        features[f"term_density_{threshold}"] = density(strengths >= threshold)
        # The same density is stronger evidence in a longer text.
        features[f"term_evidence_{threshold}"] = features[
            f"term_density_{threshold}"
        ] * np.sqrt(indices.lengths)
    return features


def _extract_feature_lists(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    matrix = np.column_stack(list(extract_dense_features(texts, lexicon).values()))
    return RaggedArray.of(matrix.ravel(), [matrix.shape[1]] * len(texts)).to_lists()


def _features_column(documents: DataFrame, lexicon: Lexicon) -> Column:
    features = map_texts(
        documents.sparkSession,
        partial(_extract_feature_lists, lexicon=lexicon),
        "text",
        "array<double>",
    )
    return array_to_vector(features).alias("features")


def _with_margin(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("margin")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Training ``trees`` requires both classes; without trees, scores fall back to ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` (doc_id, label) marks as toxic (1) or clean (0).

    Near-duplicates are removed; otherwise every word in a frequently copied toxic text would be learned as toxic.
    If either class has fewer than two examples, the model is just the smoothed toxic rate (0.5 with no examples).
    """
    sample = sample_labelled_documents(documents, labels, config.max_rows, config.seed)
    sample = stage(
        sample.repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )
    deduplicated = deduplicate_sample(sample)
    examples_per_label = np.bincount(deduplicated["label"].to_numpy(), minlength=2)
    prior = float(examples_per_label[1] + 1) / (len(deduplicated) + 2)
    if examples_per_label.min() < 2:
        return ToxicityModel(prior)

    # Stratify folds by label so that both the trees and the calibration see both classes.
    folds = pa.table(
        {
            "doc_id": deduplicated["doc_id"],
            "fold": (spans(0, examples_per_label) % NUM_FOLDS).astype(np.int32),
        }
    )
    sample = sample.join(
        F.broadcast(sample.sparkSession.createDataFrame(folds)), "doc_id"
    )
    lexicon, out_of_fold_lexicons = learn_lexicons(sample, NUM_FOLDS)
    examples = union(
        sample.filter(f"fold = {fold}").select(
            "doc_id", "label", "fold", _features_column(sample, out_of_fold_lexicon)
        )
        for fold, out_of_fold_lexicon in enumerate(out_of_fold_lexicons)
    )
    # Boosting makes many passes over this small dataset; a single sorted partition keeps them fast and deterministic.
    examples = stage(examples.repartition(1).sortWithinPartitions("doc_id")).coalesce(1)
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        maxBins=256,
        seed=config.seed,
        checkpointInterval=-1,
    )
    gbt_model = classifier.fit(examples.filter("fold > 0"))
    calibrator = IsotonicRegression(featuresCol="margin", predictionCol="score")
    return ToxicityModel(
        prior,
        lexicon,
        gbt_model,
        calibrator.fit(_with_margin(gbt_model, examples.filter("fold = 0"))),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score): the calibrated probability that a document is toxic, based only on its full ``text``.

    Produces one output row per input row, including duplicates and rows with a null id, so empty input gives empty
    output. Null, empty or blank text scores 0. Other columns are ignored, and no shuffle is required.
    """
    has_words = F.col("text").rlike(r"\S").alias("has_words")
    if model.trees is None:
        scored = documents.select(
            "doc_id", has_words, F.lit(model.prior).alias("score")
        )
    else:
        features_df = documents.select(
            "doc_id", has_words, _features_column(documents, model.lexicon)
        )
        scored = model.calibration.transform(_with_margin(model.trees, features_df))
    return scored.selectExpr("doc_id", "IF(has_words, score, 0D) AS score")
