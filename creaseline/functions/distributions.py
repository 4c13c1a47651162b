"""P-values for test statistics, and the normal quantile function as a column expression."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.functions.basic import let

# P-values below this are reported as 0.
MIN_P_VALUE = 1e-12

# Numerator and denominator coefficients, in ascending order of degree, of the three rational
# approximations in Wichura (1988), "The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666080,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
    )
    + (
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (1.0, 42.313330701600911252, 687.18700749205790830, 5394.1960214247511077)
    + (
        21213.794301586595867,
        39307.895800092710610,
        28729.085735721942674,
        5226.4952788528545610,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.63033784615654529590,
        5.76949722146069140550,
        3.6478483247632046050,
    )
    + (
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691846,
        7.745450142783414e-4,
    ),
    (1.0, 2.05319162663775882187, 1.67638483018380384940, 0.689767334985100004550)
    + (
        0.14810397642748007459,
        0.0151986665636164572,
        5.475938084995345e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.65790464350110377720,
        5.46378491116411436990,
        1.78482653991729133580,
        0.2965605718285048912,
    )
    + (
        0.0265321895265761231,
        1.2426609473880784e-3,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (1.0, 0.599832206555887937690, 0.136929880922735805310, 0.0148753612908506148525)
    + (
        7.868691311456133e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)


def _evaluate_rational(
    x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
) -> Column:
    numer, denom = (
        reduce(lambda acc, c: acc * x + c, reversed(terms)) for terms in coefficients
    )
    return numer / denom


def normal_quantile(p: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) for `p` strictly between 0 and 1."""
    q = p - 0.5
    central = let(
        0.180625 - q * q, lambda r: _evaluate_rational(r, _CENTRAL_COEFFICIENTS)
    )
    tail = let(
        F.sqrt(-F.log(F.least(p, 1 - p))),
        lambda r: F.when(
            r <= 5, _evaluate_rational(r - 1.6, _NEAR_TAIL_COEFFICIENTS)
        ).otherwise(_evaluate_rational(r - 5, _FAR_TAIL_COEFFICIENTS)),
    )
    return F.when(F.abs(q) <= 0.425, q * central).otherwise(F.signum(q) * tail)


def _clamp_p_value(p_value: float) -> float:
    return 0.0 if p_value < MIN_P_VALUE else min(p_value, 1.0)


def normal_p_value(z: float) -> float:
    """Return the two-sided p-value under the standard normal distribution."""
    return _clamp_p_value(math.erfc(abs(z) / math.sqrt(2)))


def chi_square_p_value(statistic: float) -> float:
    """Return the upper-tail p-value of a chi-square statistic with one degree of freedom."""
    return normal_p_value(math.sqrt(statistic))


def student_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value under Student's t-distribution with `dof` degrees of freedom."""
    if dof > 10**8 or t == 0:
        # Above this cutoff, the normal approximation error is smaller than the rounding error of
        # the beta function.
        return normal_p_value(t)
    x = dof / (dof + t * t)
    complement = t * t / (dof + t * t)
    if t * t > 3:
        return _clamp_p_value(_incomplete_beta(x, complement, dof / 2, 0.5))
    return _clamp_p_value(1 - _incomplete_beta(complement, x, 0.5, dof / 2))


def _incomplete_beta(x: float, complement: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function using its continued fraction.

    `complement` is `1 - x`.
    """
    fraction = 1.0
    for m in reversed(range(500)):
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd / (1 + even / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(complement) - log_beta) / (
        a * fraction
    )
