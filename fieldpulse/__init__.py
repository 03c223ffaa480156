"""fieldpulse: practice-tracking analytics on Spark.

Raw player position frames are smoothed, turned into kinematics, split into
running routes and measured; route measures are combined with roster and
rookie statistics into position-relative scores, percentiles, tiers and
quadrants, and compared with draft outcomes.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
transformation built from Spark's own functions, so all players and sessions
run in one distributed plan.
"""

from fieldpulse.config import RouteThresholds, TierRules, DEFAULT_THRESHOLDS, DEFAULT_TIER_RULES

__all__ = ["RouteThresholds", "TierRules", "DEFAULT_THRESHOLDS", "DEFAULT_TIER_RULES"]
