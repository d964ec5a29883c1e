"""Class-balanced logistic regression with L2 regularization.

The objective is half the squared L2 norm of the weights (excluding the intercept) plus C times the
weighted log loss. Newton's method converges in about five passes over the data, versus sixty or
more for a gradient method, and all models in a hyperparameter search share those passes.

The Hessian grows quadratically with the number of feature slots, so it is stored in full for the
most frequent slots and as a diagonal for the rest. L-BFGS updates compensate for the omitted terms.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from latecast.models.design import Design, SlotMatrix
from latecast.models.passes import sum_per_model
from latecast.models.settings import Fit
from latecast.models.training_data import TrainingData

FULL_CURVATURE_SLOTS = 512
MAX_PASSES = 1000

# Exact Newton steps converge quadratically near the minimum, so the next would be below 1e-4.
_NEWTON_STEP_TOLERANCE = 1e-2
_STEP_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 20
_CELLS_PER_PASS = 2**22
_CHUNK_ROWS = 20_000


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, avoiding overflow."""
    return 1 / (1 + np.exp(np.minimum(-margins, 700)))


class Linear(NamedTuple):
    """Linear model of the log odds of a delay: the intercept plus a weighted sum of the slots."""

    intercept: float
    weights: np.ndarray

    def margins(self, matrix: SlotMatrix) -> np.ndarray:
        # Accumulate per feature so identical rows get identical scores regardless of position.
        margins = np.full(matrix.rows, self.intercept)
        for weight, values in zip(self.weights, matrix.numbers):
            margins += weight * values
        padded_weights = np.append(self.weights, 0.0)
        for slots in matrix.ones:
            margins += padded_weights.take(slots)
        return margins

    def scores(self, matrix: SlotMatrix) -> np.ndarray:
        return sigmoid(self.margins(matrix))

    def parameters(self) -> pa.Table:
        """Return a table with one coefficient per slot; slot -1 is the intercept."""
        slots = np.arange(-1, len(self.weights))
        return pa.table(
            {"slot": slots, "coefficient": np.append(self.intercept, self.weights)}
        )

    @classmethod
    def from_parameters(cls, parameters: pa.Table) -> Linear:
        coefficients = parameters.sort_by("slot")["coefficient"].to_numpy()
        return cls(coefficients[0], coefficients[1:])


def fit_logistic(data: TrainingData, fits: Sequence[Fit]) -> list[Linear]:
    """Fit logistic models, each with its own design and C. Raises if any fails to converge."""
    solvers = [_Solver(data, fit) for fit in fits]
    while pending := [solver for solver in solvers if not solver.converged]:
        cumulative_cells = np.cumsum([solver.cells for solver in pending])
        active = pending[: 1 + np.searchsorted(cumulative_cells, _CELLS_PER_PASS)]
        # The sums scale linearly with C, so fits with identical coefficients share one request.
        requests, solvers_by_key = {}, defaultdict(list)
        for solver in active:
            key = solver.design, solver.coefficients.tobytes(), solver.wants_curvature
            requests[key] = solver.request()
            solvers_by_key[key].append(solver)
        groups = list(solvers_by_key.values())
        for request_id, sums in _aggregate_derivatives(
            data, list(requests.values())
        ).items():
            for solver in groups[request_id]:
                solver.advance(solver.c * sums)
    return [solver.model() for solver in solvers]


class _DerivativeRequest(NamedTuple):
    """The point at which to evaluate derivatives. The Hessian is skipped if ``block`` is None."""

    design: Design
    model: Linear
    class_weights: tuple[float, float]
    block: np.ndarray | None


def _aggregate_derivatives(
    data: TrainingData, requests: Sequence[_DerivativeRequest]
) -> dict[int, np.ndarray]:
    training_df = data.training_rows([request.design for request in requests], "fold")
    return sum_per_model(
        training_df, partial(_compute_batch_derivatives, requests), _CHUNK_ROWS
    )


def _compute_batch_derivatives(
    requests: Sequence[_DerivativeRequest], batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield derivatives per request. Rows are filtered and converted per fold, encoded per design."""
    by_fold = defaultdict(lambda: defaultdict(list))
    for request_id, request in enumerate(requests):
        by_fold[request.design.fold][request.design].append(request_id)
    folds = batch["fold"].to_numpy()
    for fold, by_design in by_fold.items():
        is_train = (folds != fold) | (fold < 0)
        column_cache = {}
        if not is_train.any():
            continue
        train_batch = batch if is_train.all() else batch.filter(is_train)
        labels = train_batch["label"].to_numpy().astype(np.intp)
        for design, request_ids in by_design.items():
            matrix = design.encode(train_batch, column_cache)
            for request_id in request_ids:
                yield request_id, _compute_derivatives(
                    requests[request_id], matrix, labels
                )


class _Solver:
    """Optimizer state for one fit. Index 0 is the intercept; ``block`` indexes the dense Hessian."""

    def __init__(self, data: TrainingData, fit: Fit) -> None:
        self.design = design = fit.design
        self.c = fit.settings.c
        # Use a tuple: ``add.at`` is many times slower on values derived from an unpickled array.
        self.class_weights = tuple(data.class_sizes[design.fold].balanced_weights)
        self.size = design.width + 1
        num_dense = design.numeric + 1
        by_frequency = np.argsort(
            -data.trip_counts(design)[design.numeric :], kind="stable"
        )
        self.block = np.append(
            np.arange(num_dense),
            num_dense + np.sort(by_frequency[:FULL_CURVATURE_SLOTS]),
        )
        self.is_exact = len(self.block) == self.size
        self.cells = 2 * self.size + len(self.block) ** 2 // 2
        self.penalty = np.minimum(np.arange(self.size), 1.0)
        self.coefficients, self.step, self.gradient = np.zeros((3, self.size))
        self.diagonal = self.curvature = None
        self.history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        self.objective = np.inf
        self.passes = 0
        self.steps = 0
        self.converged = False

    @property
    def wants_curvature(self) -> bool:
        """Whether to refresh the Hessian. Approximate ones back off, as a refresh resets L-BFGS."""
        return self.is_exact or self.steps in (0, 1, 2, 4, 8, 32, 128)

    def model(self) -> Linear:
        # Rounding gives categories with equal counts exactly equal weights, so their scores tie.
        coefficients = self.coefficients.round(11)
        return Linear(coefficients[0], coefficients[1:])

    def request(self) -> _DerivativeRequest:
        if self.passes == MAX_PASSES:
            raise RuntimeError(
                f"Logistic regression did not converge in {MAX_PASSES} passes"
            )
        self.passes += 1
        block = self.block if self.wants_curvature else None
        return _DerivativeRequest(self.design, self.model(), self.class_weights, block)

    def advance(self, sums: np.ndarray) -> None:
        """Take the next step, or backtrack by half of the last one if the objective increased."""
        loss, gradient, diagonal, packed_lower = np.split(
            sums, 1 + self.size * np.arange(3)
        )
        objective = loss[0] + self.penalty @ self.coefficients**2 / 2
        if objective > self.objective * (1 + 1e-11):
            self.step /= 2
            self.coefficients -= self.step
            return
        gradient = gradient + self.penalty * self.coefficients
        if self.wants_curvature:
            lower = np.zeros((len(self.block), len(self.block)))
            lower[np.tri(len(self.block), dtype=bool)] = packed_lower
            self.curvature = (
                lower + np.tril(lower, -1).T + np.diag(self.penalty[self.block])
            )
            self.diagonal = diagonal + 1
            self.history.clear()
        elif self.step @ (gradient - self.gradient) > 0:
            self.history.append((self.step, gradient - self.gradient))
        self.objective, self.gradient, self.steps = objective, gradient, self.steps + 1
        self.step = -self._solved(gradient, [*self.history])
        self.coefficients += self.step
        tolerance = _NEWTON_STEP_TOLERANCE if self.is_exact else _STEP_TOLERANCE
        self.converged = np.abs(self.step).max() < tolerance

    def _solved(self, vector: np.ndarray, history: list[tuple]) -> np.ndarray:
        """Multiply a vector by the inverse Hessian using the L-BFGS recursion (Nocedal, 1980)."""
        if not history:
            result = vector / self.diagonal
            result[self.block] = np.linalg.solve(self.curvature, vector[self.block])
            return result
        step, gradient_delta = history[-1]
        alpha = step @ vector / (step @ gradient_delta)
        result = self._solved(vector - alpha * gradient_delta, history[:-1])
        return result + step * (
            alpha - gradient_delta @ result / (step @ gradient_delta)
        )


def _compute_derivatives(
    request: _DerivativeRequest, matrix: SlotMatrix, labels: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and, if requested, the Hessian's diagonal and lower block triangle.

    A dot product with a one-hot slot is a sum over the rows in that category, so the cost scales
    with the number of features rather than the number of slots.
    """
    _, model, class_weights, block = request
    margins = model.margins(matrix)
    weights = np.take(class_weights, labels)
    odds = np.exp(-np.abs(margins))
    max_prob = 1 / (1 + odds)
    error_sign = (margins > 0) - labels
    loss = (weights * (np.log1p(odds) + margins * error_sign)).sum()
    # The score differs from the predicted class (0 or 1) by the less likely class's probability.
    min_prob = odds * max_prob
    row_gradients = weights * (error_sign + np.copysign(min_prob, 0 - margins))
    row_hessians = weights * min_prob * max_prob

    # One extra entry beyond the coefficients collects the rows with no active one-hot slot.
    size = len(model.weights) + 2
    dense = np.vstack([np.ones(matrix.rows), matrix.numbers])
    hot_indices = matrix.ones + 1
    weighted_dense = [] if block is None else dense * row_hessians
    gradient, *cross_terms = _sums_by_slot(
        hot_indices, [row_gradients, *weighted_dense], size
    )[:, :-1]
    gradient[: len(dense)] = dense @ row_gradients
    if block is None:
        return np.append(loss, gradient)

    block_index = np.full(size, len(block))
    hessian_dim = len(block) + 1
    block_index[block] = np.arange(len(block))
    diagonal = cross_terms[0]
    hessian = np.zeros((hessian_dim, hessian_dim))
    hessian[:-1, : len(dense)] = np.transpose(cross_terms)[block]
    hot_indices = hot_indices if hessian_dim == size else block_index.take(hot_indices)
    for index in range(1, len(hot_indices)):
        row_offsets = hot_indices[index] * hessian_dim
        for col_indices in hot_indices[:index]:
            np.add.at(hessian.reshape(-1), row_offsets + col_indices, row_hessians)
    np.fill_diagonal(hessian, diagonal[block])
    hessian[: len(dense), : len(dense)] = weighted_dense @ dense.T
    packed_lower = hessian[:-1, :-1][np.tri(len(block), dtype=bool)]
    return np.concatenate([[loss], gradient, diagonal, packed_lower])


def _sums_by_slot(
    hot_indices: np.ndarray, columns: Sequence[np.ndarray], size: int
) -> np.ndarray:
    """Sum each column by one-hot slot, packing two columns at a time into complex numbers."""
    sums = np.zeros((len(columns) + 1, size))
    pair = np.empty(hot_indices.shape[1], complex)
    for i in range(0, len(columns), 2) if len(hot_indices) else ():
        pair.real, pair.imag = columns[i], columns[min(i + 1, len(columns) - 1)]
        totals = np.zeros(size, complex)
        for slots in hot_indices:
            np.add.at(totals, slots, pair)
        sums[i], sums[i + 1] = totals.real, totals.imag
    return sums[:-1]
