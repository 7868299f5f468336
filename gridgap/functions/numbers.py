"""NULL-safe arithmetic: zero fill, port totals, guarded ratios and growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridgap.functions.cleaning import ColumnLike, _col

PORT_TIERS = ("ev_level1_evse_num", "ev_level2_evse_num", "ev_dc_fast_num")


def coalesce_zero(c: ColumnLike) -> Column:
    """NULL counts as 0."""
    return F.coalesce(_col(c), F.lit(0))


def port_total(tiers: tuple[str, ...] = PORT_TIERS) -> Column:
    """Ports of one station: the tier counts added, NULL counting as 0."""
    total = coalesce_zero(tiers[0])
    for tier in tiers[1:]:
        total = total + coalesce_zero(tier)
    return total


def guarded_ratio(num: ColumnLike, den: ColumnLike, scale: float | int = 1) -> Column:
    """num * scale / den as a double when den > 0, else NULL.

    The guard is on a positive denominator, so a zero or negative denominator
    gives NULL rather than a division.
    """
    n, d = _col(num), _col(den)
    return F.when(d > 0, (n.cast("double") * F.lit(scale)) / d)


def growth_pct(current: ColumnLike, prior: ColumnLike) -> Column:
    """(current - prior) * 100 / prior when prior > 0, else NULL; may be negative."""
    c, p = _col(current), _col(prior)
    return F.when(p > 0, ((c - p).cast("double") * F.lit(100)) / p)
