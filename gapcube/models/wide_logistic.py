"""Ridge logistic regression on high-dimensional binary features (terms), using few passes over the data.

Each pass sends one value per term to the driver, and MLlib needs more passes as the data grows. This module
preconditions L-BFGS with the Hessian: a dense block for the most frequent terms, which often co-occur, and the
diagonal for the rest, which rarely do. It reaches the same optimum in about twenty passes. Partial sums are
reduced on the executors, so each pass returns a single vector regardless of the number of tasks.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gapcube.errors import ConvergenceError

MAX_FREQUENT_TERMS = 512

# The Hessian is recomputed before these iterations. It changes most in the first few.
_HESSIAN_UPDATE_ITERATIONS = (0, 2, 5, 25, 100)
_LBFGS_HISTORY_SIZE = 10
_TERMS_PER_SLICE = 1 << 16
_PATTERNS_PER_BLOCK = 4096

# Stop once the expected decrease in loss is below this fraction of the tolerance, or within rounding error.
_MARGIN = 1e-3
_ROUNDING_TOLERANCE = 1e-14

Preconditioner = Callable[[np.ndarray], np.ndarray]


def fit_wide(
    patterns: DataFrame,
    num_terms: int,
    ridge: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, int]:
    """Fit the model and return the coefficients (intercept last) and the iteration count.

    Each pattern has term ``indices``, a ``people`` count and a ``successes`` count. Every pass scans ``patterns``.
    """
    coefficients, penalty = np.zeros(num_terms + 1), np.append(
        np.full(num_terms, 2.0 * ridge), 0
    )
    # With all coefficients at zero, each person adds 1/4 to the Hessian diagonal for each of their terms.
    term_counts = 4 * _aggregate_loss_statistics(
        patterns, coefficients, common=np.arange(0)
    )
    common, penalty = (
        np.argsort(-term_counts, kind="stable")[:MAX_FREQUENT_TERMS],
        penalty * term_counts[-1],
    )

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        sums = _aggregate_loss_statistics(patterns, x)
        return sums[-1] + penalty @ x**2 / 2, sums[:-1] + penalty * x

    loss, gradient = objective(coefficients)
    for iteration in range(max_iterations):
        if iteration in _HESSIAN_UPDATE_ITERATIONS:
            preconditioner = _build_preconditioner(
                patterns, coefficients, common, penalty
            )
            history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        step = -_two_loop_recursion(gradient, preconditioner, history)
        if -gradient @ step <= max(_MARGIN * tolerance, _ROUNDING_TOLERANCE) * max(
            loss, 1
        ):
            return coefficients, iteration
        while (trial := objective(coefficients + step))[0] > loss * (
            1 + _ROUNDING_TOLERANCE
        ) + 1e-4 * (gradient @ step):
            step /= 2
        if (gradient_delta := trial[1] - gradient) @ step > 0:
            history.append((step, gradient_delta))
        coefficients, (loss, gradient) = coefficients + step, trial
    raise ConvergenceError(
        f"the regression has not converged in {max_iterations} iterations"
    )


def _two_loop_recursion(
    gradient: np.ndarray,
    preconditioner: Preconditioner,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over a history of (step, gradient delta) pairs."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    direction = preconditioner(gradient)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


def _build_preconditioner(
    patterns: DataFrame,
    coefficients: np.ndarray,
    common: np.ndarray,
    penalty: np.ndarray,
) -> Preconditioner:
    diagonal, block = np.split(
        _aggregate_loss_statistics(patterns, coefficients, common), [len(coefficients)]
    )
    inverse = np.linalg.pinv(
        block.reshape(len(common), -1) + np.diag(penalty[common]), 1e-12, hermitian=True
    )
    diagonal = diagonal + penalty

    def precondition(gradient: np.ndarray) -> np.ndarray:
        direction = np.divide(
            gradient, diagonal, out=np.zeros_like(gradient), where=diagonal > 0
        )
        direction[common] = inverse @ gradient[common]
        return direction

    return precondition


def _aggregate_loss_statistics(
    patterns: DataFrame, coefficients: np.ndarray, common: np.ndarray | None = None
) -> np.ndarray:
    """Compute in one pass the gradient followed by the log loss or, given ``common``, the Hessian diagonal and block."""
    bc_coefficients = patterns.sparkSession.sparkContext.broadcast(coefficients)
    dim = len(coefficients)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(dim + (1 if common is None else len(common) ** 2))
        common_positions = np.full(dim, -1)
        if common is not None:
            common_positions[common] = np.arange(len(common))
        for block in (
            b.slice(offset, _PATTERNS_PER_BLOCK)
            for b in batches
            for offset in range(0, len(b), _PATTERNS_PER_BLOCK)
        ):
            people = block["people"].to_numpy()
            successes = block["successes"].to_numpy()
            row_range = np.arange(len(block))
            row_indices = np.append(
                np.repeat(row_range, block["indices"].value_lengths().to_numpy()),
                row_range,
            )
            term_indices = np.append(
                block["indices"].flatten().to_numpy(), np.full(len(block), dim - 1)
            )
            logit = np.bincount(row_indices, bc_coefficients.value[term_indices])
            softplus = np.logaddexp(0, logit)
            if common is None:
                np.add.at(
                    sums,
                    term_indices,
                    (people * np.exp(logit - softplus) - successes)[row_indices],
                )
                sums[-1] += (people * softplus - successes * logit).sum()
            else:
                variance = people * np.exp(logit - 2 * softplus)
                is_common = common_positions[term_indices] >= 0
                np.add.at(sums, term_indices, variance[row_indices])
                design = np.zeros((len(block), len(common)))
                design[
                    row_indices[is_common], common_positions[term_indices[is_common]]
                ] = np.sqrt(variance)[row_indices[is_common]]
                sums[dim:] += (design.T @ design).ravel()
        for start in range(0, len(sums), _TERMS_PER_SLICE):
            yield pa.record_batch(
                {
                    "start": [start],
                    "sums": [sums[start : start + _TERMS_PER_SLICE].tobytes()],
                }
            )

    def merge_partial_sums(slices: pa.Table) -> pa.Table:
        # Sum in sorted order so floating-point rounding is deterministic.
        total = sum(map(np.frombuffer, sorted(slices["sums"].to_pylist())))
        return pa.table({"start": slices["start"][:1], "sums": [total.tobytes()]})

    schema = "start bigint, sums binary"
    try:
        totals = (
            patterns.mapInArrow(compute_partial_sums, schema)
            .groupBy("start")
            .applyInArrow(merge_partial_sums, schema)
            .collect()
        )
    finally:
        bc_coefficients.destroy()
    return np.concatenate([np.frombuffer(sums) for _, sums in sorted(totals)])
