"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon used for the features is learned from the labels, so it covers the same languages. Training documents
are featurized with out-of-fold term weights to prevent target leakage, which would make the trees overfit to
memorised words. Scoring is a projection, so no text is shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.errors import ModelSizeError
from gapcube.llm.batches import iter_block_slices, split_batches_by_bytes
from gapcube.llm.columns import sanitize_text
from gapcube.llm.sampling import seeded_sample
from gapcube.llm.toxicity_features import (
    SEED_WORDS,
    TERM_WEIGHT_THRESHOLDS,
    Lexicon,
    TokenizedTexts,
    features,
)
from gapcube.scratch import materialize, materialize_counting, release
from gapcube.session import create_small_df

# Fold 0 is held out for calibration and the others train the trees. Lexicon row NUM_FOLDS is fitted on all folds.
NUM_FOLDS = 5
ROWS_PER_TRAINING_TASK = 50_000

# Shallow trees that sample half the features per split give graded scores even from a few hundred labels.
GBT_PARAMS = {
    "maxIter": 20,
    "stepSize": 0.2,
    "maxDepth": 2,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.5",
}

# A term's weight is toxic / (toxic + CLEAN_WEIGHT * clean + DOUBT), where toxic and clean are its occurrence counts
# in each class and DOUBT is a smoothing constant. Counts are capped per document, so one document alone cannot add
# a term to the lexicon. Seed words get a toxic pseudo-count of SEED_USES.
CLEAN_WEIGHT, DOUBT = 2, 3
USES_PER_DOCUMENT, SEED_USES = 3, 10

# The lexicon is shipped to every task, and takes about 120 MB at this size.
MAX_LEXICON_TERMS = 1 << 21

# Training rows are down-weighted during calibration, but stabilise it where fold 0 has few rows.
SEEN_ROW_WEIGHT = 0.25

# Share of the uncalibrated probability blended into the score, to break ties within an isotonic step.
UNCALIBRATED_SHARE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer. If the labels lacked either class, it has no trees and predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its full ``text``.

        Null texts are scored as empty strings. Duplicate rows and rows with a null id are preserved, and empty
        input gives empty output. Long texts are not truncated and need about 17 times their size in memory.
        """
        return self._scored(docs, F.col("doc_id")).select(
            F.col("carried").alias("doc_id"), "score"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``."""
        return (
            self._scored(docs, F.struct("*"))
            .filter(F.col("score") < threshold)
            .select("carried.*")
        )

    def _scored(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        if self.trees is None:
            return docs.select(
                passthrough_col.alias("carried"), F.lit(self.base_rate).alias("score")
            )
        features_df = docs.select(
            passthrough_col.alias("carried"),
            _make_featurizer(self.lexicon)(sanitize_text(), F.lit(NUM_FOLDS)),
        )
        calibrated_df = self.calibration.transform(
            _with_probability(self.trees, features_df)
        )
        score = F.col("calibrated") + UNCALIBRATED_SHARE * (
            F.col("probability") - F.col("calibrated")
        )
        return calibrated_df.select("carried", score.alias("score"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, seed: int = 42
) -> ToxicityModel:
    """Fit a model on a seeded sample of at most ``max_rows`` documents that have a ``toxic`` label in ``labels``.

    Labels that are null or lack a ``doc_id`` are ignored. Identical texts are deduplicated, and treated as toxic if
    any of their labels is toxic.
    """
    examples_df = _sample_training_examples(docs, labels, max_rows, seed)
    n_rows, base_rate, n_classes = examples_df.selectExpr(
        "count(*)",
        "coalesce(avg(label), 0)",
        "count(DISTINCT label) FILTER (WHERE fold > 0)",
    ).first()
    if n_classes < 2:
        return ToxicityModel(base_rate)
    lexicon = fit_lexicon(examples_df)
    out_of_fold_features = _make_featurizer(lexicon)(F.col("text"), F.col("fold"))
    features_df = materialize(
        examples_df.select("digest", "label", "fold", out_of_fold_features)
    )
    # A deterministic row order makes the trees independent of the input partitioning.
    train_df = (
        features_df.filter("fold > 0")
        .repartition(n_rows // ROWS_PER_TRAINING_TASK + 1)
        .sortWithinPartitions("digest")
    )
    gbt_model = GBTClassifier(**GBT_PARAMS, maxBins=128, seed=seed).fit(train_df)
    calibrator = fit_calibrator(_with_probability(gbt_model, features_df))
    release(examples_df, features_df)
    return ToxicityModel(base_rate, lexicon, gbt_model, calibrator)


def fit_calibrator(predictions_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of ``label`` on the trees' ``probability``, weighting rows of ``fold`` 0 highest."""
    weight = F.when(F.col("fold") == 0, 1.0).otherwise(SEEN_ROW_WEIGHT)
    # Most rows tie at the lowest probability, so aggregate ties before the regression sorts them.
    agg_exprs = [
        F.sum(weight).alias("weight"),
        (F.sum(weight * F.col("label")) / F.sum(weight)).alias("label"),
    ]
    regression = IsotonicRegression(
        featuresCol="probability", weightCol="weight", predictionCol="calibrated"
    )
    return regression.fit(predictions_df.groupBy("probability").agg(*agg_exprs))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample labelled documents, deduplicate them by text and assign folds.

    Sampling the labels before the join bounds the broadcast size and avoids shuffling the remaining documents.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels_df = labels_by_doc.agg(F.expr("max(double(int(toxic) > 0)) AS label"))
    sampled_df = seeded_sample(doc_labels_df, ["doc_id"], max_rows, seed)
    labelled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    deduped_df = labelled_df.groupBy("text").agg(F.max("label").alias("label"))
    digest = F.xxhash64("text", F.lit(seed))
    examples_df = materialize(
        deduped_df.withColumns(
            {"digest": digest, "fold": F.pmod(digest, F.lit(NUM_FOLDS)).cast("int")}
        )
    )
    release(sampled_df)
    return examples_df


def fit_lexicon(examples_df: DataFrame) -> Lexicon:
    """Fit term weights from rows of ``text``, ``label`` and ``fold``: once per held-out fold, and once on all folds.

    The lexicon is never truncated. If it is too large to ship to the tasks, ``ModelSizeError`` is raised before
    it is collected.
    """
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = TokenizedTexts(batch["text"])
            count_col_indices = (
                batch["label"].to_numpy().astype(int) * NUM_FOLDS
                + batch["fold"].to_numpy()
            )
            for terms in words.terms():
                text_indices, term_indices, frequencies = words.uses(terms)
                counts = np.zeros((len(count_cols), len(terms.dictionary)), np.int64)
                np.add.at(
                    counts,
                    (count_col_indices[text_indices], term_indices),
                    np.minimum(frequencies, USES_PER_DOCUMENT),
                )
                yield pa.record_batch(
                    [terms.dictionary, *counts], ["term", *count_cols]
                )

    schema = ", ".join(
        ["term string", *(f"{col_name} long" for col_name in count_cols)]
    )
    seed_words_df = create_small_df(
        examples_df.sparkSession,
        [(word, *[0] * len(count_cols)) for word in SEED_WORDS],
        schema,
    )
    counts_df = (
        examples_df.select("text", "label", "fold")
        .mapInArrow(count_terms, schema)
        .unionByName(seed_words_df)
    )

    def compute_weight(held_out_fold: int) -> Column:
        clean, toxic = (
            sum(
                F.sum(f"{label}_{fold}")
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            )
            for label in ("clean", "toxic")
        )
        toxic += F.when(F.col("term").isin(SEED_WORDS), SEED_USES).otherwise(0)
        weight = toxic / (toxic + CLEAN_WEIGHT * clean + DOUBT)
        return F.when(
            (toxic > USES_PER_DOCUMENT) & (weight >= TERM_WEIGHT_THRESHOLDS[0]), weight
        ).otherwise(0.0)

    weights_df = counts_df.groupBy("term").agg(
        *(
            compute_weight(fold).alias(f"strength_{fold}")
            for fold in range(NUM_FOLDS + 1)
        )
    )
    max_weight = F.greatest(*weights_df.columns[1:])
    lexicon_df, n_terms = materialize_counting(weights_df.filter(max_weight > 0))
    if n_terms > MAX_LEXICON_TERMS:
        raise ModelSizeError(
            f"the labels give a lexicon of {n_terms} terms; fit on fewer rows"
        )
    terms, *weights = lexicon_df.toArrow().columns
    release(lexicon_df)
    return Lexicon(
        terms.combine_chunks().cast(pa.string()),
        np.array([column.to_numpy() for column in weights]),
    )


def _make_featurizer(lexicon: Lexicon) -> Callable[[Column, Column], Column]:
    """Return a function that builds the ``features`` column from a text and a lexicon row index."""

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array, lexicon_rows: pa.Array) -> pa.Array:
        feature_blocks = (
            features(texts[rows], lexicon, lexicon_rows[rows].to_numpy())
            for rows in iter_block_slices(texts)
        )
        matrix = np.vstack(
            [np.column_stack(list(block.values())) for block in feature_blocks]
        )
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return lambda text, lexicon_row: array_to_vector(
        featurize(text, lexicon_row)
    ).alias("features")


def _with_probability(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )
