"""Closed-form link probabilities.

The model uses Markov logic (Richardson and Domingos, 2006): a world's probability is proportional to the
exponential of the total weight of the rules it satisfies. Each link has two Boolean variables: x at the
candidate stage and y after refinement. Candidate rules assert x with total weight `prior`; refinement rules
assert "x implies y" with total weight `support` and "x implies not y" with total weight `penalty`. The worlds
xy = 00, 01, 10 and 11 then have unnormalized probabilities 1, 1, exp(prior - support) and
exp(prior - penalty), so no sampling is needed.

All computations use log-odds to avoid overflow and saturation at large weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute log(1 + exp(value)) without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def refined_log_odds(prior: Column, support: Column, penalty: Column) -> Column:
    """Return the marginal log-odds of the refined link (y)."""
    return softplus(prior - penalty) - softplus(prior - support)


def candidate_log_odds(prior: Column, support: Column, penalty: Column) -> Column:
    """Return the marginal log-odds of the candidate link (x), accounting for the refinement rules."""
    return prior - support + softplus(support - penalty) - math.log(2)
