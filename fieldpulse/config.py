"""Parameters of the route, scoring and tiering rules.

All defaults are the values the route and tier definitions use; callers may
pass their own frozen instances to study other settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Drill labels of the numbered drive drills that route analysis uses:
# "Drive 1" up to "Drive 13", matched exactly.
DRIVE_DRILLS: tuple[str, ...] = tuple(f"Drive {i}" for i in range(1, 14))

# The three families of drill labels, each matched exactly.
DRILL_FAMILIES: dict[str, tuple[str, ...]] = {
    "D": tuple(f"D{i}" for i in range(1, 11)),
    "Team": ("Team", "Team 1", "Team 2", "Team 3"),
    "Drive": DRIVE_DRILLS,
}

# Scouting sheet groups, in sheet order.
POSITION_GROUPS: tuple[str, ...] = ("RB", "WR", "TE", "OL", "DT", "DE", "IB", "OB", "DC", "DS")

# Position code -> sheet group. OC, OG and OT share the OL sheet; QB and FB
# have no sheet and map to NULL.
POSITION_TO_GROUP: dict[str, str] = {
    "RB": "RB", "WR": "WR", "TE": "TE",
    "OC": "OL", "OG": "OL", "OT": "OL",
    "DT": "DT", "DE": "DE", "IB": "IB", "OB": "OB", "DC": "DC", "DS": "DS",
}

# Rookie statistics z-scored into production, per sheet group. total_snaps
# applies to every group; these are the further metrics.
PRODUCTION_METRICS: dict[str, tuple[str, ...]] = {
    "RB": ("rushing_yards", "rushing_touchdowns", "receiving_yards"),
    "WR": ("receiving_receptions", "receiving_yards", "receiving_touchdowns"),
    "TE": ("receiving_receptions", "receiving_yards", "receiving_touchdowns"),
    "OL": (),
    "DT": ("pressures", "run_defense_tackles"),
    "DE": ("pressures", "run_defense_tackles"),
    "IB": ("pressures", "run_defense_tackles"),
    "OB": ("pressures", "run_defense_tackles"),
    "DC": ("defense_interceptions", "defense_pass_breakups", "run_defense_tackles"),
    "DS": ("defense_interceptions", "defense_pass_breakups", "run_defense_tackles"),
}
PRODUCTION_BASE_METRIC = "total_snaps"

# Per-player route measures averaged into a speed profile and z-scored.
SPEED_PROFILE_METRICS: tuple[str, ...] = ("avg_speed", "p75_speed", "max_speed", "p95_accel", "max_accel")


@dataclass(frozen=True)
class RouteThresholds:
    """Thresholds of motion validity, route stops and route retention.

    Units are yards and seconds; the values fit a 10 Hz feed.
    """

    # heading_ok: the turn limit is tight above this speed
    heading_speed_split: float = 0.9
    heading_limit_fast: float = 0.6
    heading_limit_slow: float = 1.2
    # valid_motion bounds, all strict
    max_speed: float = 9.0
    min_step: float = 0.1
    max_step: float = 1.2
    slow_speed: float = 0.9
    min_slow_progress: float = 0.2
    # stop flags
    stop_speed: float = 0.5
    stop_speed_two_back: float = 0.7
    backward_step: float = 0.3
    gap_seconds: float = 0.25
    # retention of candidate routes
    min_frames: int = 12
    min_speed_frames: int = 2
    min_duration: float = 0.5
    min_total_disp: float = 6.0
    # measure heading change the short way round (off: plain absolute change)
    wrap_heading: bool = False
    drills: tuple[str, ...] = field(default=DRIVE_DRILLS)

    def with_(self, **changes) -> "RouteThresholds":
        from dataclasses import replace

        return replace(self, **changes)


DEFAULT_THRESHOLDS = RouteThresholds()

# Tier labels, best first, with the lowest rounded percentile each needs.
TIER_1 = "Tier 1: Draftable Player + Expected Contributor"
TIER_2A = "Tier 2a: Draftable Player + Needs Development to Consistently Produce"
TIER_2B = "Tier 2b: PFA + Limited Athletic Ceiling"
TIER_3 = "Tier 3: Routine Practice Squad Player"
TIER_4 = "Tier 4: Camp Invite/90-Man Roster Player"

# Speed / production quadrant labels (zero counts as high).
QUADRANT_1 = "Q1: Projectable Athleticism / Higher Production"
QUADRANT_2 = "Q2: Projectable Athleticism / Lower Production"
QUADRANT_3 = "Q3: Non-Projectable Athleticism / Lower Production"
QUADRANT_4 = "Q4: Non-Projectable Athleticism / Higher Production"


@dataclass(frozen=True)
class TierRules:
    """Weights of the projection score and the tier cut-offs."""

    speed_weight: float = 0.75
    production_weight: float = 0.25
    cutoffs: tuple[tuple[float, str], ...] = ((80.0, TIER_1), (60.0, TIER_2A), (40.0, TIER_2B), (20.0, TIER_3))
    fallback_tier: str = TIER_4


DEFAULT_TIER_RULES = TierRules()
