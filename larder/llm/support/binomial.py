"""Exact binomial tail probabilities."""

import math

import numpy as np


def binomial_critical_value(trials: int, p: float, alpha: float) -> int:
    """Return the largest k with P(X <= k) <= `alpha` for X ~ Binomial(`trials`, `p`), or -1.

    Observing at most k events is therefore evidence that the true rate is below `p`: the one-sided
    Clopper-Pearson upper bound at confidence 1 - `alpha` is at most `p`.
    """
    if p >= 1:
        return trials - 1
    # The critical value is below the median, which is at most the ceiling of the mean.
    counts = np.arange(1, min(math.ceil(trials * p), trials) + 1)
    log_ratios = np.log((trials - counts + 1) / counts * p / (1 - p))
    log_pmf = trials * math.log1p(-p) + np.cumsum(np.append(0.0, log_ratios))
    return (
        int(np.searchsorted(np.logaddexp.accumulate(log_pmf), math.log(alpha), "right"))
        - 1
    )
