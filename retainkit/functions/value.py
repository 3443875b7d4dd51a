"""Lifetime value, tiers and the retention action rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HORIZON_MONTHS = 24

# Labels of the three value tiers, lowest first.
CLV_TIERS = ("Low CLV", "Mid CLV", "High CLV")
# Labels of the three risk bands, lowest first, and their upper edges.
RISK_TIERS = ("Low Risk", "Medium Risk", "High Risk")
RISK_EDGES = (0.0, 0.3, 0.6, 1.0)

# Recommended actions; each starts with the code that cohorts select on.
ACTION_PRIORITIZE = "PRIORITIZE: proactive retention offer"
ACTION_REWARD = "REWARD: early access / loyalty perks (already staying)"
ACTION_DO_NOT_INVEST = "DO NOT INVEST: low value, unlikely to be saved profitably"
ACTION_MONITOR = "MONITOR: no action needed yet"
ACTION_CODES = ("PRIORITIZE", "REWARD", "DO NOT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_months(p: Column | str, horizon: int = HORIZON_MONTHS) -> Column:
    """Expected remaining months: min(1 / max(p / 12, 1 / (4 H)), H).

    The floor on the hazard keeps the division finite; with H = 24 the result is
    24 for p <= 0.5 and 12 / p above.  A null probability gives null.
    """
    p = _col(p)
    hazard = F.greatest(p / F.lit(12.0), F.lit(1.0 / (4 * horizon)))
    months = F.least(F.lit(1.0) / hazard, F.lit(float(horizon)))
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(months)


def lifetime_value(monthly_value: Column | str, p: Column | str, horizon: int = HORIZON_MONTHS) -> Column:
    """Monthly value times expected remaining months; no discount or margin."""
    return _col(monthly_value).cast("double") * expected_months(p, horizon)


def transactional_monthly_value(monetary: Column | str, tenure_days: Column | str) -> Column:
    """Spend per 30-day month of tenure, counting at least one month."""
    return _col(monetary) / F.greatest(_col(tenure_days) / F.lit(30.0), F.lit(1.0))


def risk_tier(p: Column | str, include_lowest: bool = False) -> Column:
    """Left-open bins (0, 0.3], (0.3, 0.6], (0.6, 1]; anything else is null.

    A score of exactly 0 has no tier unless ``include_lowest`` is set.
    """
    p = _col(p)
    low_ok = (p >= RISK_EDGES[0]) if include_lowest else (p > RISK_EDGES[0])
    return (
        F.when(low_ok & (p <= RISK_EDGES[1]), F.lit(RISK_TIERS[0]))
        .when((p > RISK_EDGES[1]) & (p <= RISK_EDGES[2]), F.lit(RISK_TIERS[1]))
        .when((p > RISK_EDGES[2]) & (p <= RISK_EDGES[3]), F.lit(RISK_TIERS[2]))
        .otherwise(F.lit(None).cast("string"))
    )


def clv_tier(rank: Column | str, n: int) -> Column:
    """Thirds by ascending rank r of n: Low if r <= (n+1) div 3, Mid if r <= 2n div 3.

    This matches a quantile cut of first-come ranks, which is not ``ntile(3)``:
    7,043 rows split 2348 / 2347 / 2348.
    """
    r = _col(rank)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r <= F.lit((n + 1) // 3), F.lit(CLV_TIERS[0]))
        .when(r <= F.lit((2 * n) // 3), F.lit(CLV_TIERS[1]))
        .otherwise(F.lit(CLV_TIERS[2]))
    )


def recommended_action(clv_tier_col: Column | str, risk_tier_col: Column | str) -> Column:
    """Action from value tier x risk tier; everything unlisted is MONITOR."""
    tier, risk = _col(clv_tier_col), _col(risk_tier_col)
    high = tier.eqNullSafe(CLV_TIERS[2])
    low = tier.eqNullSafe(CLV_TIERS[0])
    return (
        F.when(high & risk.isin(RISK_TIERS[1], RISK_TIERS[2]), F.lit(ACTION_PRIORITIZE))
        .when(high & risk.eqNullSafe(RISK_TIERS[0]), F.lit(ACTION_REWARD))
        .when(low & risk.eqNullSafe(RISK_TIERS[2]), F.lit(ACTION_DO_NOT_INVEST))
        .otherwise(F.lit(ACTION_MONITOR))
    )
