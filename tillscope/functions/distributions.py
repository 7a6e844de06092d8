"""Tail probabilities of the normal, chi-square and beta distributions.

Spark SQL has no special functions, but Apache Commons Math ships with Spark and `java_method`
can call it at full double precision. The calls use reflection, so apply these after aggregation.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import java_method, lit, when

from tillscope.functions.numbers import as_double

# Standard normal quantiles at 0.975 and 0.8, for a two-sided 5% significance level and 80% power.
Z_95 = 1.959964
Z_POWER_80 = 0.841621


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    args_not_null = reduce(operator.and_, [arg.isNotNull() for arg in args])
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return when(
        args_not_null, java_method(java_class, lit(method), *args).cast("double")
    )


def two_sided_p(z: Column | str) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(as_double(z)) / math.sqrt(2))


def chi_square_p(statistic: Column | str, dof: Column | str) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with `dof` degrees of freedom."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", as_double(dof) / 2, as_double(statistic) / 2
    )


def beta_cdf(x: Column | str, a: Column | str, b: Column | str) -> Column:
    """Evaluate the Beta(a, b) cumulative distribution function at `x`."""
    return _call_special_function(
        "Beta", "regularizedBeta", as_double(x), as_double(a), as_double(b)
    )
