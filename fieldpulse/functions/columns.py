"""Scalar column expressions used by the operators.

Each function returns a Spark ``Column`` so it stays inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldpulse.config import (
    DEFAULT_TIER_RULES,
    POSITION_TO_GROUP,
    QUADRANT_1,
    QUADRANT_2,
    QUADRANT_3,
    QUADRANT_4,
    TierRules,
)

# Leading ISO date-time of a frame time, with an optional fraction of up to
# six digits; whatever follows (a "Z", an offset, junk) is ignored.
FRAME_TIME_PREFIX = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_frame_time(ts: Column | str) -> Column:
    """Text frame time -> UTC ``timestamp``.

    The leading ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` is read as UTC wall time; a
    trailing zone such as ``Z`` or ``+00:00`` never shifts it. Text without
    that prefix (empty, ``NA``, other formats) and impossible dates give NULL.
    """
    prefix = F.regexp_extract(_col(ts), FRAME_TIME_PREFIX, 1)
    return F.when(prefix != "", F.try_to_timestamp(F.concat(prefix, F.lit("Z")))).cast("timestamp")


def normalize_player_id(col: Column | str) -> Column:
    """Numeric player id -> its plain decimal text, the key the frames use."""
    return _col(col).cast("long").cast("string")


def match_drill_family(col: Column | str, labels: Iterable[str]) -> Column:
    """True when the drill label is exactly one of ``labels``.

    Built as a literal IN-list so the filter is pushed to the Parquet scan.
    """
    return _col(col).isin(list(labels))


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Median of three values; NULL when any of them is NULL."""
    med = F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
    return F.when(a.isNotNull() & b.isNotNull() & c.isNotNull(), med)


def wrapped_angle_change(d: Column) -> Column:
    """Absolute heading change ``d`` taken the short way round: ``min(d, 2π − d)``."""
    return F.least(d, F.lit(2 * math.pi) - d)


def sign_of_median(negatives: Column, zeros: Column, positives: Column,
                   max_negative: Column, min_positive: Column) -> Column:
    """Sign of a median from counts, without sorting the values.

    With ``m`` negative, ``z`` zero and ``p`` positive values (``n`` in all),
    sorted ascending the value at 0-based index ``k`` is negative for
    ``k < m``, zero for ``k < m + z`` and positive after that. An odd count
    has one middle index; an even count takes the mean of two, whose sign is
    that of either middle value unless one is negative and the other
    positive, when it is the sign of ``max_negative + min_positive``. Only
    counts, a max and a min are needed, so the aggregate combines map-side.
    Returns a double -1, 0 or 1, or NULL for no values.
    """
    n = negatives + zeros + positives

    def sign_at(k: Column) -> Column:
        return (F.when(k < negatives, F.lit(-1.0))
                .when(k < negatives + zeros, F.lit(0.0))
                .otherwise(F.lit(1.0)))

    odd = sign_at(F.floor((n - 1) / 2))
    low = sign_at(F.floor(n / 2) - 1)
    high = sign_at(F.floor(n / 2))
    even = (F.when(low == high, low)
            .when((low == -1.0) & (high == 1.0), F.signum(max_negative + min_positive))
            .otherwise(low + high))
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even)


def position_group(position: Column | str) -> Column:
    """Position code -> scouting sheet group (OC/OG/OT -> OL); NULL for QB, FB and anything else."""
    pairs = []
    for code, group in POSITION_TO_GROUP.items():
        pairs += [F.lit(code), F.lit(group)]
    return F.try_element_at(F.create_map(*pairs), _col(position))


def projection_score(speed: Column | str, production: Column | str,
                     rules: TierRules = DEFAULT_TIER_RULES) -> Column:
    """Weighted projection score; NULL when either input is NULL."""
    return F.lit(rules.speed_weight) * _col(speed) + F.lit(rules.production_weight) * _col(production)


def projection_pct(pct_rank: Column | str) -> Column:
    """Percent rank (0..1) -> whole percentile 0..100 as a double.

    Rounds to two places the way the tiering rules require: of
    ``floor(100p)/100`` and ``ceil(100p)/100`` take the one nearer ``p`` in
    double arithmetic, the even one on an exact tie. ``round`` and ``bround``
    both differ from this on some values (0.125 -> 12, 0.025 -> 3).
    """
    p = _col(pct_rank)
    lo = F.floor(p * 100)
    hi = F.ceil(p * 100)
    d_lo = F.abs(p - lo / 100.0)
    d_hi = F.abs(hi / 100.0 - p)
    pick = (F.when(d_lo < d_hi, lo)
            .when(d_hi < d_lo, hi)
            .when(lo % 2 == 0, lo)
            .otherwise(hi))
    return F.when(p.isNotNull(), pick.cast("double"))


def forecast_tier(pct: Column | str, rules: TierRules = DEFAULT_TIER_RULES) -> Column:
    """Rounded percentile -> tier label; the first cut-off reached wins, NULL falls to the last tier."""
    p = _col(pct)
    expr = None
    for cutoff, label in rules.cutoffs:
        expr = (F.when(p >= cutoff, F.lit(label)) if expr is None
                else expr.when(p >= cutoff, F.lit(label)))
    return expr.otherwise(F.lit(rules.fallback_tier))


def quadrant(speed: Column | str, production: Column | str) -> Column:
    """Speed / production sign quadrant; zero counts as high; NULL if either is NULL."""
    s, p = _col(speed), _col(production)
    return (F.when((s >= 0) & (p >= 0), F.lit(QUADRANT_1))
            .when((s >= 0) & (p < 0), F.lit(QUADRANT_2))
            .when((s < 0) & (p < 0), F.lit(QUADRANT_3))
            .when((s < 0) & (p >= 0), F.lit(QUADRANT_4)))
