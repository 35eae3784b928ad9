"""Ridge logistic regression on binary features (terms), fitted to aggregated counts.

People with identical terms form one covariate pattern, so the data is aggregated once and each iteration scans only
the patterns. Each term has its own coefficient, and failure to converge raises an error.

The coefficients are held in a single vector, so the vocabulary size is checked before collecting it. Narrow models use
MLlib and wide models use :mod:`gapcube.models.wide_logistic`. Scoring joins the coefficient table on the term.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcube.errors import ConvergenceError, ModelSizeError
from gapcube.models.wide_logistic import fit_wide
from gapcube.scratch import materialize, materialize_counting, release
from gapcube.session import create_small_df

MAX_ITERATIONS = 5000

# This many coefficients take about 50 MB, including the term names.
MAX_TERMS = 1 << 20

# Up to this many terms, the cost of sending a gradient to the driver on every iteration is negligible.
MAX_NARROW_TERMS = 1 << 12

# Coefficients are summed as integer multiples of this step, so the result is independent of summation order.
_QUANTIZATION_STEP = 2.0**-40


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model with its intercept, one coefficient per term and the number of training ``iterations``."""

    intercept: float
    coefficients: dict[str, float]
    iterations: int

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return a materialized DataFrame of ``term`` and ``coefficient``."""
        return materialize(
            create_small_df(
                spark,
                list(self.coefficients.items()),
                "term string, coefficient double",
            )
        )

    def probabilities(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Predict a ``probability`` from each row's ``terms``, ignoring unseen terms. ``key_cols`` must be a unique key.

        The size-bounded model is broadcast to avoid skew on frequent terms. Only one sum per row is shuffled.
        """
        exploded = df.select(*key_cols, F.explode_outer("terms").alias("term"))
        weighted = exploded.join(
            F.broadcast(self.coefficient_table(df.sparkSession)), "term", "left"
        )
        logit = self.intercept + _QUANTIZATION_STEP * F.sum(
            F.zeroifnull(F.col("coefficient") / _QUANTIZATION_STEP).cast("bigint")
        )
        return weighted.groupBy(*key_cols).agg(
            (1 / (1 + F.exp(-logit))).alias("probability")
        )


def build_vocabulary(df: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """Return the sorted distinct ``terms``. Raises before collecting them if there are more than ``max_terms``."""
    distinct_terms, num_terms = materialize_counting(
        df.select(F.explode("terms").alias("term")).distinct()
    )
    try:
        if num_terms > max_terms:
            raise ModelSizeError(f"a model may have {max_terms} terms, not {num_terms}")
        return sorted(distinct_terms.toArrow()["term"].to_pylist())
    finally:
        release(distinct_terms)


def fit_logistic(
    patterns: DataFrame,
    terms: list[str],
    ridge: float,
    tolerance: float,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticFit:
    """Minimise the penalised mean log loss until the loss or its gradient converges within ``tolerance``.

    Each pattern has an array of distinct ``terms``, a ``people`` count and a ``successes`` count. The
    L2 penalty is ``ridge`` times the sum of squared coefficients, excluding the intercept.
    """
    if len(terms) > MAX_TERMS:
        raise ModelSizeError(f"a model may have {MAX_TERMS} terms, not {len(terms)}")
    # MLlib needs a feature even for an intercept-only model. The empty placeholder term matches no pattern.
    vectorizer = CountVectorizerModel.from_vocabulary(
        terms or [""], "terms", "features"
    )
    if len(terms) > MAX_NARROW_TERMS:
        count_cols = (F.col(name).cast("double") for name in ("people", "successes"))
        indices = F.unwrap_udt("features")["indices"].alias("indices")
        indexed = materialize(
            vectorizer.transform(patterns).select(indices, *count_cols).dropna()
        )
        try:
            coefficients, iterations = fit_wide(
                indexed, len(terms), ridge, tolerance, max_iterations
            )
        finally:
            release(indexed)
        return LogisticFit(
            float(coefficients[-1]),
            dict(zip(terms, coefficients[:-1].tolist())),
            iterations,
        )
    outcomes = patterns.selectExpr(
        "terms", "stack(2, 1D, successes, 0D, people - successes) AS (label, weight)"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=2 * ridge,
        standardization=False,
        tol=tolerance,
        maxIter=max_iterations,
    )
    model = regression.fit(vectorizer.transform(outcomes.filter("weight > 0")))
    iterations = model.summary.totalIterations
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"the regression has not converged in {max_iterations} iterations"
        )
    return LogisticFit(
        model.intercept,
        dict(zip(terms, model.coefficients.toArray().tolist())),
        iterations,
    )
