"""Business rules, used as parameter defaults so that callers can override them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Keywords in a listing's name that identify an add-on, trial or utility rather than a game.
NON_GAME_TERMS = (
    "soundtrack",
    "ost",
    "dlc",
    "demo",
    "beta",
    "trailer",
    "pack",
    "bundle",
    "tool",
    "server",
    "dedicated",
    "playtest",
    "episode",
    "season pass",
)

# Games with these adult content tags are excluded from the ranking.
ADULT_TAGS = ("Sexual Content", "Nudity", "NSFW", "Hentai", "Eroge")

# Tags grouped by the production effort they imply.
HIGH_EFFORT_TAGS = (
    "MMO",
    "Massively Multiplayer",
    "Open World",
    "Battle Royale",
    "Grand Strategy",
    "4X",
    "MMORPG",
    "Early Access",
    "Sandbox",
)
MEDIUM_EFFORT_TAGS = (
    "RPG",
    "Action RPG",
    "Survival",
    "Co-op",
    "Multiplayer",
    "Metroidvania",
    "Strategy",
    "Simulation",
    "Online Co-Op",
)
LOW_EFFORT_TAGS = (
    "Puzzle",
    "Visual Novel",
    "Platformer",
    "Casual",
    "Point & Click",
    "Arcade",
    "Runner",
    "Roguelite",
    "Card Game",
    "Tower Defense",
    "2D",
    "Pixel Graphics",
    "Hand-drawn",
    "Cute",
    "Anime",
    "Minimalist",
    "Relaxing",
    "Singleplayer",
)

# Fraction of the list price a studio keeps after store fees, discounts, refunds and taxes.
NET_REVENUE_SHARE = 0.35

# Minimum sample size for a tag to appear in reports.
MIN_GAMES_PER_TAG = 10

# A niche has low competition if its game count is at or below this quantile across niches.
LOW_COMPETITION_QUANTILE = 0.35

# Models are trained on games released before this date and applied to the rest.
RECENT_FROM = date(2024, 1, 1)

# A game with at least this many owners is a hit.
HIT_OWNERS = 50_000

# Inclusive release year ranges for the market reports and the tag trends.
MARKET_YEARS = (2010, 2025)
TREND_YEARS = (2018, 2025)

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14


@dataclass(frozen=True)
class PriceBands:
    """Ascending price bands: free, `(inclusive upper bound, label)` pairs, then open-ended."""

    free: str = "Free to Play"
    ceilings: tuple[tuple[float, str], ...] = (
        (5, "Up to $5"),
        (10, "$5 - $10"),
        (20, "$10 - $20"),
        (40, "$20 - $40"),
    )
    above: str = "Above $40"

    @property
    def labels(self) -> list[str]:
        return [self.free, *(label for _, label in self.ceilings), self.above]


@dataclass(frozen=True)
class EffortTier:
    """A group of tags that each add `weight` to a game's complexity score."""

    name: str
    weight: float
    tags: tuple[str, ...]


@dataclass(frozen=True)
class Weights:
    """Weight of each normalised metric in the opportunity score."""

    revenue_per_review: float = 0.40
    positive_pct: float = 0.35
    ccu_to_owners_ratio: float = 0.25


@dataclass(frozen=True)
class ScoringRules:
    """Ranking eligibility criteria and parameters for estimating return and production effort."""

    min_price: float = 3
    min_reviews: int = 10
    blocked_tags: tuple[str, ...] = ADULT_TAGS
    revenue_share: float = NET_REVENUE_SHARE
    base_complexity: float = 5
    complexity_range: tuple[float, float] = (1, 10)
    effort_tiers: tuple[EffortTier, ...] = (
        EffortTier("high", 2, HIGH_EFFORT_TAGS),
        EffortTier("medium", 0.5, MEDIUM_EFFORT_TAGS),
        EffortTier("low", -0.5, LOW_EFFORT_TAGS),
    )
    weights: Weights = Weights()


# The default weights, plus one scenario emphasising each of the three metrics.
WEIGHT_SCENARIOS = {
    "base": Weights(),
    "revenue": Weights(0.60, 0.20, 0.20),
    "rating": Weights(0.20, 0.60, 0.20),
    "retention": Weights(0.20, 0.20, 0.60),
}

# Owners-per-review tiers as `(minimum review count, low multiplier, high multiplier)`.
OWNERS_PER_REVIEW = ((1, 70, 80), (100, 50, 60), (1_000, 40, 50), (10_001, 30, 40))
