"""Newton-type optimizers that update parameters between passes over the data.

An optimizer is a generator that yields the parameters to evaluate and receives their aggregates.
This lets multiple optimizers share a single Spark pass.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Hashable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np

MOST_ITERATIONS = 100
MOST_BACKTRACKS = 60
MOST_DAMPED_STEPS = 2000
MOST_BOUNDED_STEPS = 300

# An optimizer converges once a step changes a typical utility by less than the tolerance. That
# step is still applied, so the error in the estimates is roughly the square of the tolerance.
PRECISE, ROUGH = 1e-8, 1e-5

# Near a true maximum the gain drops sharply between steps. Under separation it decays slowly.
_SLOWEST_FINAL_DECAY = 0.05
_SMALLEST_EIGENVALUE = 1e-12
_SUMMATION_NOISE = 1e-13
_LEVEL_SLOPE = 1e-12


class FitError(RuntimeError):
    """Estimation failed. ``reason`` is ``singular``, ``separated`` or ``unconverged``."""

    def __init__(self, reason: str, detail: str):
        super().__init__(reason, detail)
        self.reason = reason

    def __str__(self) -> str:
        return "{} fit: {}".format(*self.args)


def _singular_error() -> FitError:
    return FitError(
        "singular", "the cases do not tell the terms apart, or there are no cases"
    )


def _separation_error() -> FitError:
    return FitError(
        "separated", "the likelihood keeps rising as estimates grow without bound"
    )


@dataclass(frozen=True)
class Evaluation:
    """The log-likelihood and its derivatives at one point, summed over cases.

    ``units`` counts independent situations or persons. ``information`` is the negative Hessian
    and ``outer`` sums the outer products of the per-unit gradients. ``yardstick`` is a positive
    definite matrix of the same order that defines the step norm. A unit's weight in it must not
    exceed its share of the situations, otherwise steps would shrink as that unit grows.
    """

    log_likelihood: float
    units: float
    gradient: np.ndarray
    information: np.ndarray
    outer: np.ndarray
    yardstick: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all fields into a vector that can be summed across cases."""
        matrices = np.ravel([self.information, self.outer, self.yardstick])
        return np.concatenate(
            [[self.log_likelihood, self.units], self.gradient, matrices]
        )

    @staticmethod
    def from_flat(vector: np.ndarray | None, terms: int) -> Evaluation:
        """Rebuild an evaluation from ``flat`` output; ``None`` (no cases) gives all zeros."""
        if vector is None:
            vector = np.zeros(2 + terms + 3 * terms**2)
        matrices = vector[2 + terms :].reshape(3, terms, terms)
        return Evaluation(
            float(vector[0]), float(vector[1]), vector[2 : 2 + terms], *matrices
        )


@dataclass(frozen=True)
class OptimizationResult:
    """The final estimates, their evaluation and the iteration count."""

    estimates: np.ndarray
    sums: Evaluation
    iterations: int


Optimizer = Generator[np.ndarray, Evaluation, OptimizationResult]


def _is_positive_definite(matrix: np.ndarray) -> bool:
    """Check that a symmetric matrix is numerically positive definite, regardless of term scale."""
    if not (np.isfinite(matrix).all() and (np.diag(matrix) > 0).all()):
        return False
    scale = np.sqrt(np.diag(matrix))
    return np.linalg.eigvalsh(matrix / scale / scale[:, None])[0] > _SMALLEST_EIGENVALUE


def invert(matrix: np.ndarray) -> np.ndarray:
    """Invert an information or covariance matrix."""
    if not _is_positive_definite(matrix):
        raise _singular_error()
    scale = np.sqrt(np.diag(matrix))
    return np.linalg.inv(matrix / scale / scale[:, None]) / scale / scale[:, None]


def _safeguarded_newton_step(at: Evaluation) -> np.ndarray:
    """Return a norm-bounded Newton step that ascends even where the likelihood is not concave."""
    whitening = np.linalg.inv(np.linalg.cholesky(at.yardstick)).T
    eigvals, eigvecs = np.linalg.eigh(whitening.T @ at.information @ whitening)
    eigvals = np.where(eigvals > 0, eigvals, np.maximum(-eigvals, 0.1))
    step = eigvecs.T @ whitening.T @ at.gradient / eigvals
    return whitening @ eigvecs @ step / max(1.0, np.sqrt(step @ step / at.units))


def newton(
    start: np.ndarray,
    concave: bool = True,
    positive: slice = slice(0),
    tolerance: float = PRECISE,
    on_step: Callable[[np.ndarray], None] | None = None,
) -> Optimizer:
    """Maximise a log-likelihood, keeping the parameters in ``positive`` above 0."""
    point, prev_gain = start, np.inf
    current = yield point
    if not (np.isfinite(current.flat()).all() and (start[positive] > 0).all()):
        raise FitError(
            "unconverged", "the likelihood cannot be evaluated at the starting values"
        )
    for iteration in range(1, MOST_ITERATIONS + 1):
        if not _is_positive_definite(
            current.information if concave else current.yardstick
        ):
            raise _singular_error() if iteration == 1 else _separation_error()
        step = (
            invert(current.information) @ current.gradient
            if concave
            else _safeguarded_newton_step(current)
        )
        gain = current.gradient @ step
        if gain <= tolerance**2 * current.units:
            if gain > _SLOWEST_FINAL_DECAY * prev_gain:
                raise _separation_error()
            if not _is_positive_definite(current.information):
                raise _singular_error()
            optimum = replace(
                current, log_likelihood=float(current.log_likelihood + gain / 2)
            )
            return OptimizationResult(point + step, optimum, iteration)
        point, current = yield from _backtrack(point, current, step, positive)
        prev_gain = gain
        if on_step:
            on_step(point)
    raise FitError("unconverged", f"no maximum within {MOST_ITERATIONS} steps")


def damped_newton(start: np.ndarray) -> Optimizer:
    """Maximise a concave log-likelihood known to have a maximum, until the gradient is near zero.

    When probabilities saturate, the information vanishes but the gradient does not. Damping keeps
    each step within a trust radius, which grows after an accepted step and shrinks after a
    rejected one. All parameters must have the same unit.
    """
    point, radius = start, 4.0
    current = yield point
    if not np.isfinite(current.flat()).all():
        raise FitError(
            "unconverged", "the likelihood cannot be evaluated at the starting values"
        )
    for iteration in range(1, MOST_DAMPED_STEPS + 1):
        grad_norm = np.linalg.norm(current.gradient)
        # The floating-point precision of large parameters limits how small the gradient can get.
        if (
            grad_norm
            <= max(_LEVEL_SLOPE, np.spacing(np.abs(point).max())) * current.units
        ):
            return OptimizationResult(point, current, iteration)
        eigvals, eigvecs = np.linalg.eigh(current.information)
        step = eigvecs @ (
            eigvecs.T @ current.gradient / (eigvals.clip(min=0) + grad_norm / radius)
        )
        trial = yield point + step
        roundoff = _SUMMATION_NOISE * (abs(current.log_likelihood) + current.units)
        if (
            trial.log_likelihood - current.log_likelihood
            >= current.gradient @ step / 10 - roundoff
        ):
            point = point + step
            current = trial
            radius = max(radius, 2 * np.linalg.norm(step))
        else:
            radius = np.linalg.norm(step) / 4
    raise FitError("unconverged", f"no maximum within {MOST_DAMPED_STEPS} steps")


def bounded_bfgs(start: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> Optimizer:
    """Maximise with box-constrained BFGS, using gradient outer products as initial curvature."""
    point, is_reset = start, True
    current = yield point
    if not np.isfinite(current.flat()).all():
        raise FitError(
            "unconverged", "the likelihood cannot be evaluated at the starting values"
        )
    curvature = current.outer
    for iteration in range(1, MOST_BOUNDED_STEPS + 1):
        target = _solve_bounded_quadratic(
            point, current.gradient, curvature, lower, upper
        )
        if current.gradient @ (target - point) <= ROUGH**2 * current.units:
            if is_reset:
                return OptimizationResult(point, current, iteration)
            curvature, is_reset = current.outer, True
            continue
        for _ in range(MOST_BACKTRACKS):
            trial = yield target
            if (
                trial.log_likelihood > current.log_likelihood
                and np.isfinite(trial.flat()).all()
            ):
                break
            target = point + (target - point) / 3
        else:
            raise FitError("unconverged", "no step raises the likelihood")
        step = target - point
        grad_diff = current.gradient - trial.gradient
        pred_diff = curvature @ step
        # Powell's damping keeps the curvature positive where the likelihood is not concave.
        if step @ grad_diff < 0.2 * step @ pred_diff:
            grad_diff = pred_diff + (grad_diff - pred_diff) * 0.8 * (
                step @ pred_diff
            ) / (step @ (pred_diff - grad_diff))
        curvature = curvature + np.outer(grad_diff, grad_diff) / (step @ grad_diff)
        curvature -= np.outer(pred_diff, pred_diff) / (step @ pred_diff)
        point, current, is_reset = target, trial, False
    raise FitError("unconverged", f"no maximum within {MOST_BOUNDED_STEPS} steps")


def _solve_bounded_quadratic(
    point: np.ndarray,
    gradient: np.ndarray,
    curvature: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Maximise a quadratic model, fixing each parameter once it reaches a bound."""
    target = point.copy()
    scale = np.sqrt(np.diag(curvature).clip(min=0))
    free = (scale > 0) & np.where(gradient > 0, point < upper, point > lower)
    while free.any():
        scaled = curvature[np.ix_(free, free)] / np.outer(scale[free], scale[free])
        scaled_grad = (gradient - curvature @ (target - point))[free] / scale[free]
        step = np.zeros(len(point))
        step[free] = (
            np.linalg.pinv(scaled, _SMALLEST_EIGENVALUE, True)
            @ scaled_grad
            / scale[free]
        )
        bounds = np.where(step > 0, upper, lower)
        max_steps = np.divide(
            bounds - target, step, out=np.full(len(step), np.inf), where=step != 0
        )
        if max_steps[blocking_idx := max_steps.argmin()] >= 1:
            return (target + step).clip(lower, upper)
        target = (target + max_steps[blocking_idx] * step).clip(lower, upper)
        target[blocking_idx], free[blocking_idx] = bounds[blocking_idx], False
    return target


def _backtrack(
    point: np.ndarray, at: Evaluation, step: np.ndarray, positive: slice
) -> Generator[np.ndarray, Evaluation, tuple[np.ndarray, Evaluation]]:
    """Run a backtracking line search until the step does not decrease the likelihood."""
    while ((point + step)[positive] < point[positive] / 4).any():
        step = step / 2
    for _ in range(MOST_BACKTRACKS):
        trial = yield point + step
        decrease = at.log_likelihood - trial.log_likelihood
        if not np.isfinite(trial.flat()).all():
            decrease = np.inf
        if decrease <= _SUMMATION_NOISE * (abs(at.log_likelihood) + at.units):
            return point + step, trial
        gain = at.gradient @ step
        step = step * max(0.1, gain / (2 * (gain + decrease)))
    raise FitError("unconverged", "no step raises the likelihood")


def run_optimizers(
    optimizers: Mapping[Hashable, Optimizer],
    evaluate: Callable[[dict[Hashable, np.ndarray]], Mapping[Hashable, Evaluation]],
) -> Iterator[tuple[Hashable, OptimizationResult | FitError]]:
    """Run optimizers with one shared ``evaluate`` call per round, yielding each result or error."""
    points = {key: next(optimizer) for key, optimizer in optimizers.items()}
    while points:
        for key, evaluation in evaluate(dict(points)).items():
            try:
                points[key] = optimizers[key].send(evaluation)
            except (StopIteration, FitError) as exc:
                del points[key]
                yield key, exc.value if isinstance(exc, StopIteration) else exc


def run_optimizer(
    search: Optimizer, evaluate: Callable[[np.ndarray], Evaluation]
) -> OptimizationResult:
    """Run a single optimizer to convergence, propagating any ``FitError``."""
    point = next(search)
    try:
        while True:
            point = search.send(evaluate(point))
    except StopIteration as exc:
        return exc.value
