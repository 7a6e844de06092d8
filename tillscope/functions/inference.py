"""Test statistics for comparing two groups."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sqrt, var_samp, when

from tillscope.domain import ALPHA
from tillscope.functions.numbers import as_double, safe_divide


class Proportion(NamedTuple):
    """Column names for one group's success and trial counts."""

    successes: str
    trials: str

    @property
    def rate(self) -> Column:
        """Successes per trial, or null if there are no trials."""
        return safe_divide(self.successes, self.trials)

    @property
    def testable(self) -> Column:
        """Whether the rate is a valid proportion. Orders per session, for example, can exceed 1."""
        return self.rate <= 1


def relative_lift(treatment: Proportion, control: Proportion) -> Column:
    """Return the difference in rates relative to the control rate."""
    return safe_divide(treatment.rate - control.rate, control.rate)


def pooled_z(treatment: Proportion, control: Proportion) -> Column:
    """Compute the two-proportion z statistic with pooled variance and no continuity correction.

    Returns null if either group has no trials or more successes than trials, or if the pooled
    variance is zero.
    """
    pooled_rate = safe_divide(
        as_double(treatment.successes) + as_double(control.successes),
        as_double(treatment.trials) + as_double(control.trials),
    )
    variance = pooled_rate * (1 - pooled_rate)
    std_error = sqrt(
        safe_divide(variance, treatment.trials) + safe_divide(variance, control.trials)
    )
    z = safe_divide(treatment.rate - control.rate, std_error)
    return when(treatment.testable & control.testable, z)


def unpooled_standard_error(treatment: Proportion, control: Proportion) -> Column:
    """Compute the unpooled standard error of the difference in rates, for confidence intervals."""
    treatment_var, control_var = (
        safe_divide(p.rate * (1 - p.rate), p.trials) for p in (treatment, control)
    )
    return when(
        treatment.testable & control.testable, sqrt(treatment_var + control_var)
    )


def is_significant(p_value: Column | str, alpha: float = ALPHA) -> Column:
    """Check whether the p-value is strictly below `alpha`. A null p-value is not significant."""
    return coalesce(as_double(p_value) < alpha, lit(False))


def sample_variance(value: Column) -> Column:
    """Aggregate with `var_samp`, returning exactly zero for constant input despite floating-point error."""
    return var_samp(value) * (F.min(value) < F.max(value)).cast("int")
