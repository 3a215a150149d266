"""Distribution functions and normality test statistics for the regression summaries."""

import math

import numpy as np

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12


def reported_p_value(p_value: float) -> float:
    """Return the p-value, or 0 if it is below `MIN_P_VALUE`."""
    return p_value if p_value >= MIN_P_VALUE else 0.0


def student_t_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom.

    Uses Craig's integral for the normal tails, averaged over the estimated variance. The integrand
    is smooth in the log of the angle's tangent, so a Riemann sum is accurate to 14 digits.
    """
    step = 1 / 16
    u = np.arange(-40, 40, step)
    tails = np.exp(-dof / 2 * np.log1p(t * t * (1 + np.exp(-2 * u)) / dof))
    return min(float(np.sum(tails / np.cosh(u)) * step / math.pi), 1.0)


def student_t_critical_value(alpha: float, dof: float) -> float:
    """Find the positive ``t`` whose `student_t_p_value` equals ``alpha``, using bisection."""
    low, high = 0.0, 1 / alpha
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if student_t_p_value(mid, dof) > alpha else (low, mid)
    return high


def jarque_bera(n: int, skew: float, kurtosis: float) -> float:
    """Return the Jarque-Bera statistic. Expects Pearson kurtosis (3 for a normal distribution)."""
    return n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)


def omnibus(n: int, skew: float, kurtosis: float) -> float | None:
    """Return D'Agostino's K-squared statistic, which requires at least eight observations.

    See D'Agostino, Belanger and D'Agostino, "A suggestion for using powerful and informative tests
    of normality" (1990).
    """
    if n < 8:
        return None
    skew_variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    skew_excess = (
        36 * (n - 7) * (n**2 + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * skew_excess / (math.sqrt(2 * skew_excess + 4) + 2)
    transformed_skew = math.asinh(skew * math.sqrt(w2_minus_1 / (2 * skew_variance)))
    z_skew = transformed_skew / math.sqrt(math.log1p(w2_minus_1) / 2)

    mean = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    sqrt_beta1 = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    divisor = 1 + (kurtosis - mean) * math.sqrt(2 / (variance * (a - 4)))
    if divisor == 0:
        return None
    z_kurtosis = (1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / divisor)) * math.sqrt(
        9 * a / 2
    )
    return z_skew**2 + z_kurtosis**2
