"""Stock-out risk tiers, recommended actions and a rule-based risk score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import as_long
from shelfcast.functions.text import lookup

# Inclusive probability thresholds for the high and medium risk tiers.
HIGH_RISK = 0.70
MEDIUM_RISK = 0.40

# Recommended store manager action for each tier.
MANAGER_ACTIONS = {
    "HIGH": "Raise replenishment order today.",
    "MEDIUM": "Monitor closely; place order within 2-3 days if trend continues.",
    "LOW": "No action needed.",
}


def risk_tier(score: Column) -> Column:
    """Map a probability or score between 0 and 1 to 'HIGH', 'MEDIUM' or 'LOW'."""
    return (
        F.when(score >= HIGH_RISK, "HIGH")
        .when(score >= MEDIUM_RISK, "MEDIUM")
        .otherwise("LOW")
    )


def manager_action(tier: Column) -> Column:
    """Return the recommended action for a risk tier."""
    return lookup(tier, MANAGER_ACTIONS)


def stock_level_risk() -> Column:
    """Compute a risk score from inventory alone: 1 when out of stock, 0.5 at the reorder level.

    Null and negative inputs are treated as 0.
    """
    reorder_level = F.greatest(as_long("reorder_lvl"), F.lit(0))
    stock = F.greatest(as_long("closing_stock"), F.lit(0))
    return F.coalesce(F.try_divide(reorder_level, reorder_level + stock), F.lit(1.0))
