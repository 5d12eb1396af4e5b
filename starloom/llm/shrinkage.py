"""Empirical Bayes shrinkage for rates measured on groups of very different sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds on the prior strength, as a pseudo-count of documents, regardless of the between-group variance.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1000.0


def moment_aggregates(value: Column) -> list[Column]:
    """Return the count (``n``), sum (``total``) and sum of squares (``squares``) aggregates of a value in [0, 1]."""
    return [
        F.count("*").alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    ]


def fit_prior(
    group_stats: DataFrame, *parent_cols: str, default: float = 0.5
) -> tuple[float, float]:
    """Fit a beta prior to the groups' true rates and return its mean and strength (``alpha + beta``).

    Uses the method of moments: the variance of the true rates is that of the observed rates minus the sampling
    variance. With ``parent_cols``, variance is measured among groups with the same parent. Groups are weighted equally,
    so a very large group cannot dominate the prior. If there are no groups, the mean is ``default``.
    """
    parent_stats = group_stats.groupBy(*parent_cols).agg(
        F.expr("avg(total / n) AS mean"),
        F.expr("var_samp(total / n) AS spread"),
        F.expr("IF(count(*) > 1, avg(1 / n), NULL) AS noise"),
        F.expr("avg(try_divide(squares - total * total / n, n - 1)) AS inner"),
    )
    mean, between_var, mean_inv_n, within_var = parent_stats.agg(
        *map(F.avg, ("mean", "spread", "noise", "inner"))
    ).first()
    if mean is None:
        return default, MAX_STRENGTH
    if (
        between_var is None
        or within_var is None
        or between_var <= within_var * mean_inv_n
    ):
        return mean, MAX_STRENGTH
    return mean, min(
        max(within_var / (between_var - within_var * mean_inv_n), MIN_STRENGTH),
        MAX_STRENGTH,
    )


def posterior_mean(
    total: Column, n: Column, prior_mean: Column | float, strength: float
) -> Column:
    """Return the posterior mean of a rate under a beta prior."""
    return (total + strength * prior_mean) / (n + strength)
