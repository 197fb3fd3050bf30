"""Long-only and risk parity solvers for a single month's portfolio weights."""

import numpy as np

_TOLERANCE = 1e-10
_STEPS_PER_ASSET = 100


def solve_long_only(
    covariance: np.ndarray, expected_returns: np.ndarray, cap: float = np.inf
) -> np.ndarray:
    """Return the weights in [0, `cap`] that sum to 1 and minimise `w'Sw / 2 - expected_returns'w`.

    Uses a primal active-set method: solve for the free weights, fix any weight that hits a bound,
    and free the fixed weight that would improve the objective most.
    """
    volatility, correlation = _standardise(covariance)
    weights = np.zeros(len(expected_returns))
    lowest_vol_idx = np.argsort(volatility)[: int(1 / cap) + 1]
    weights[lowest_vol_idx] = 1 / len(lowest_vol_idx)
    is_free = weights > 0
    for _ in range(_STEPS_PER_ASSET * len(expected_returns)):
        free = np.flatnonzero(is_free)
        fixed_weights = np.where(is_free, 0.0, weights)
        rhs = (
            np.stack(
                [
                    expected_returns - covariance @ fixed_weights,
                    np.ones_like(expected_returns),
                ]
            )[:, free]
            / volatility[free]
        )
        unconstrained, budget_direction = (
            np.linalg.solve(correlation[np.ix_(free, free)], rhs.T).T / volatility[free]
        )
        multiplier = (
            1 - fixed_weights.sum() - unconstrained.sum()
        ) / budget_direction.sum()
        step = unconstrained + multiplier * budget_direction - weights[free]
        bounds = np.where(step < 0, 0.0, cap)
        step_limits = np.divide(
            bounds - weights[free], step, np.full(len(free), np.inf), where=step != 0
        )
        blocking_idx = step_limits.argmin()
        if step_limits[blocking_idx] < 1 and len(free) > 1:
            weights[free] += step_limits[blocking_idx] * step
            weights[free[blocking_idx]], is_free[free[blocking_idx]] = (
                bounds[blocking_idx],
                False,
            )
            continue

        weights[free] += step
        gradient = (covariance @ weights - expected_returns - multiplier) / volatility
        kkt_violation = np.where(
            is_free, 0.0, np.where(weights > 0, gradient, -gradient)
        )
        if kkt_violation.max() <= _TOLERANCE * np.sqrt(weights @ covariance @ weights):
            return weights.clip(0, cap)
        is_free[kkt_violation.argmax()] = True
    raise ArithmeticError("the long-only weights did not converge")


def solve_risk_parity(covariance: np.ndarray) -> np.ndarray:
    """Return the positive weights that sum to 1 and give every asset an equal risk contribution.

    Up to scaling, the weights minimise `x'Cx / 2 - sum(log x)`. Damped Newton steps on this
    objective keep every iterate positive (Spinu, 2013).
    """
    volatility, correlation = _standardise(covariance)
    x = np.full(len(volatility), np.sqrt(len(volatility) / correlation.sum()))
    for _ in range(_STEPS_PER_ASSET * len(volatility)):
        gradient = correlation @ x - 1 / x
        step = np.linalg.solve(correlation + np.diag(x**-2), gradient)
        newton_decrement = np.sqrt(abs(gradient @ step))
        x -= step / (1 + newton_decrement)
        if newton_decrement < _TOLERANCE:
            return x / volatility / (x / volatility).sum()
    raise ArithmeticError("the equal-risk weights did not converge")


def _standardise(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a covariance matrix into volatilities and correlations for numerical stability.

    A single bad price can make variances differ by many orders of magnitude.
    """
    volatility = np.sqrt(np.diag(covariance))
    return volatility, covariance / np.outer(volatility, volatility)
