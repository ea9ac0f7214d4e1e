"""Standard normal functions as Column expressions and driver-side constants."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)
LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)
INV_SQRT_PI = 1.0 / math.sqrt(math.pi)
Z95 = 1.959964  # the two-sided 95% factor used by served intervals

# Coefficients of Hart's double-precision rational approximation of the
# normal tail (as published by G. West, "Better approximations to
# cumulative normal functions", 2005): numerator and denominator
# polynomials in |x| for |x| < 7.07, highest power first.
_TAIL_NUM = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
             112.079291497871, 221.213596169931, 220.206867912376)
_TAIL_DEN = (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
             296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)


def _horner(x: Column, coefs: tuple[float, ...]) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-0.5 * z * z) / F.lit(SQRT_2PI)


def norm_cdf(z: Column) -> Column:
    """Standard normal distribution function, accurate to about 1e-14.

    Hart's rational approximation of the tail for ``|z| < 7.07`` and a
    continued fraction beyond, evaluated JVM-side in generated code.
    """
    a = F.abs(z)
    e = F.exp(-0.5 * a * a)
    near = e * _horner(a, _TAIL_NUM) / _horner(a, _TAIL_DEN)
    cf = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    far = e / cf / F.lit(SQRT_2PI)
    tail = F.when(a > 37.0, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)
    return F.when(z > 0, F.lit(1.0) - tail).otherwise(tail)


def normal_quantile(p: float) -> float:
    """Standard normal quantile, computed once on the driver."""
    return NormalDist().inv_cdf(p)


def two_sided_z(level: float) -> float:
    """Factor ``z`` with ``P(|Z| <= z) = level``."""
    return normal_quantile((1.0 + level) / 2.0)


def gaussian_nll(actual: Column, mu: Column, sigma: Column) -> Column:
    """Negative log-likelihood of ``actual`` under ``N(mu, sigma)``."""
    z = (actual - mu) / sigma
    return F.lit(LOG_SQRT_2PI) + F.ln(sigma) + 0.5 * z * z


def gaussian_crps(actual: Column, mu: Column, sigma: Column) -> Column:
    """Continuous ranked probability score of ``N(mu, sigma)`` at ``actual``."""
    z = (actual - mu) / sigma
    return sigma * (z * (2.0 * norm_cdf(z) - 1.0) + 2.0 * norm_pdf(z) - F.lit(INV_SQRT_PI))
