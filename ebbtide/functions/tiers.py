"""Subscription tier codes and risk tiers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.defaults import RISK_TIER_EDGES, RISK_TIER_NAMES, SUBSCRIPTION_CODES

UNKNOWN_RISK = "unknown"


def encode_subscription(
    tier: Column, codes: Mapping[str, int] = SUBSCRIPTION_CODES
) -> Column:
    """Return the ordinal code of a subscription tier, or 0 if the tier is null or unknown."""
    encoded = F.when(tier.isNull(), 0)
    for name, code in codes.items():
        encoded = encoded.when(tier == name, code)
    return encoded.otherwise(0)


@dataclass(frozen=True)
class RiskTiers:
    """Named churn probability bins. Each edge is an inclusive upper bound."""

    names: tuple[str, ...] = RISK_TIER_NAMES
    edges: tuple[float, ...] = RISK_TIER_EDGES

    def __post_init__(self):
        if len(self.names) != len(self.edges) + 1:
            raise ValueError("Risk tiers need one more name than edges")
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError("Risk tier edges must ascend")

    def of(self, probability: Column) -> Column:
        """Return the risk tier for a probability, or ``unknown`` if it is null or outside [0, 1]."""
        tier = F.when(
            probability.isNull() | ~probability.between(0.0, 1.0), UNKNOWN_RISK
        )
        for name, edge in zip(self.names, self.edges):
            tier = tier.when(probability <= edge, name)
        return tier.otherwise(self.names[-1])


RISK_TIERS = RiskTiers()
