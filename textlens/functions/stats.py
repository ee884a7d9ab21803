"""Column expressions for the statistics the jobs compute.

All arithmetic is done in double precision: a product of four counts near
100,000 overflows a 64-bit integer, and Spark's ANSI mode would raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chi_square_2x2(n11: Column | str, n10: Column | str, n01: Column | str,
                   n00: Column | str, total: Column | str | None = None) -> Column:
    """Pearson chi-square of a 2x2 table without continuity correction.

    ``N (n11 n00 - n10 n01)^2 / ((n11+n10)(n01+n00)(n11+n01)(n10+n00))``.
    ``N`` is ``total`` when given, else the sum of the cells (the two differ
    only for tables whose cells mix occurrence and document counts). Null when
    the denominator is zero, for example for a term present in every document
    or a single category.
    """
    a, b, c, d = (_col(x).cast("double") for x in (n11, n10, n01, n00))
    n = a + b + c + d if total is None else _col(total).cast("double")
    diff = a * d - b * c
    numerator = n * (diff * diff)
    denominator = (a + b) * (c + d) * (a + c) * (b + d)
    return F.when(denominator != 0, numerator / denominator)


def hash_fraction(seed: int | str, key: Column | str) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key`` alone.

    The first 8 hex digits of the MD5 of ``"<seed>:<key>"``, read as an
    unsigned 32-bit integer and divided by 2^32. It does not depend on
    partitioning or row order, so splits drawn from it are reproducible and
    rows with the same key always land together.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_name(fraction: Column, weights: tuple[float, ...] = (0.6, 0.2, 0.2),
               names: tuple[str, ...] = ("train", "validation", "test")) -> Column:
    """Assign a split name by cumulative thresholds on ``fraction``."""
    if len(weights) != len(names) or not names:
        raise ValueError("one weight per split name is needed")
    total = float(sum(weights))
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = (F.when(fraction < F.lit(bound), F.lit(name)) if expr is None
                else expr.when(fraction < F.lit(bound), F.lit(name)))
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` in double, 0 when the denominator is 0."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def chi_square_p_value(statistic: Column | str, dof: Column | str) -> Column:
    """Upper-tail probability of the chi-square distribution, as MLlib reports it.

    ``1 - P(dof / 2, statistic / 2)`` with ``P`` the regularised lower
    incomplete gamma function of Apache Commons Math (the library MLlib's
    chi-square test uses, on Spark's class path), called through Spark SQL's
    ``java_method``. Computing one minus the CDF in double precision makes
    p-values below about 1e-16 exactly 0, as in MLlib. A test with no degrees
    of freedom or a statistic of 0 gives 1.
    """
    stat = _col(statistic).cast("double")
    k = _col(dof).cast("double")
    cdf = F.call_function(
        "java_method", F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaP"), k / 2.0, stat / 2.0).cast("double")
    return F.when((k > 0) & (stat > 0), F.lit(1.0) - cdf).otherwise(F.lit(1.0))
