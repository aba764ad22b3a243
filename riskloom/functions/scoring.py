"""Rule-based transaction scoring expressions.

The score of a transaction is ``amount / 100`` plus a merchant bonus: merchants on the
preferred list add 10, every other merchant (NULL included) adds 5. Matching is exact text,
so case and surrounding spaces matter. The score is kept as an unrounded double; for exact
means the same score is also available as integer hundredths (``risk_score_cents``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Merchants that earn the higher score bonus, and the two bonus values.
BONUS_MERCHANTS = ("Apple", "Amazon")
HIGH_BONUS = 10
BASE_BONUS = 5

# Fixed merchant blacklist used when no registry is given.
BLACKLIST = ("Shell", "Starbucks")

# Tier cut-offs on the score: above 50 is HIGH, above 25 MEDIUM, otherwise LOW.
HIGH_TIER_ABOVE = 50
MEDIUM_TIER_ABOVE = 25
TIERS = ("HIGH", "MEDIUM", "LOW")

# A score above 40 marks a high-risk transaction.
HIGH_RISK_ABOVE = 40


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def merchant_bonus(merchant: str | Column = "merchant",
                   bonus_merchants: Sequence[str] = BONUS_MERCHANTS,
                   high_bonus: int = HIGH_BONUS, base_bonus: int = BASE_BONUS) -> Column:
    m = _col(merchant)
    return F.when(m.isin(*bonus_merchants), F.lit(high_bonus)).otherwise(F.lit(base_bonus))


def risk_score(amount: str | Column = "amount", merchant: str | Column = "merchant",
               bonus_merchants: Sequence[str] = BONUS_MERCHANTS,
               high_bonus: int = HIGH_BONUS, base_bonus: int = BASE_BONUS) -> Column:
    """``amount / 100 + bonus`` as an unrounded double; NULL amount gives NULL."""
    return (_col(amount).cast("double") / F.lit(100)
            + merchant_bonus(merchant, bonus_merchants, high_bonus, base_bonus).cast("double"))


def risk_score_cents(amount: str | Column = "amount", merchant: str | Column = "merchant",
                     bonus_merchants: Sequence[str] = BONUS_MERCHANTS,
                     high_bonus: int = HIGH_BONUS, base_bonus: int = BASE_BONUS) -> Column:
    """The same score as exact integer hundredths (``amount + 100 * bonus``)."""
    return (_col(amount).cast("long")
            + merchant_bonus(merchant, bonus_merchants, high_bonus, base_bonus).cast("long") * 100)


def risk_tier(score: str | Column = "risk_score", high_above: float = HIGH_TIER_ABOVE,
              medium_above: float = MEDIUM_TIER_ABOVE) -> Column:
    """HIGH / MEDIUM / LOW; a NULL score gives a NULL tier, never LOW by fall-through."""
    s = _col(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s > high_above, F.lit("HIGH"))
            .when(s > medium_above, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def is_high_risk(score: str | Column = "risk_score", above: float = HIGH_RISK_ABOVE) -> Column:
    """``score > above``; a NULL score is not high-risk."""
    return F.coalesce(_col(score) > F.lit(above), F.lit(False))


def blacklisted(merchant: str | Column = "merchant", blacklist: Sequence[str] = BLACKLIST) -> Column:
    """Exact membership in a fixed list; NULL merchants are not blacklisted."""
    return F.coalesce(_col(merchant).isin(*blacklist), F.lit(False))


def amount_over(amount: str | Column = "amount", threshold: float = 5000) -> Column:
    """``amount > threshold``; NULL stays NULL and NaN never exceeds a threshold."""
    a = _col(amount)
    return F.when(F.isnan(a.cast("double")), F.lit(False)).otherwise(a > F.lit(threshold))
