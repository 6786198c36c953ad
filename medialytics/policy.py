"""Policy settings that determine which titles are downloaded to local storage."""

from dataclasses import dataclass
from datetime import timedelta

# Title keywords that indicate a special edition.
EDITION_KEYWORDS = (
    "criterion",
    "director's cut",
    "restored",
    "remastered",
    "limited edition",
    "uncut",
    "extended",
    "collector's edition",
    "special edition",
)


@dataclass(frozen=True)
class RarityRules:
    """Criteria for flagging titles that would be hard to find again if removed from cloud storage."""

    edition_keywords: tuple[str, ...] = EDITION_KEYWORDS
    old_before_year: int = 1990
    home_language: str = "en"
    gem_rating: float = 8.0
    gem_votes_below: int = 50_000
    genres: tuple[str, ...] = ("Foreign", "World Cinema", "Silent")
    seeders_below: int = 10


@dataclass(frozen=True)
class DownloadPolicy:
    """Thresholds and rules for play completion, download approval and eviction."""

    completion_pct: int = 90
    rewatch_window: timedelta = timedelta(days=90)
    watch_threshold: int = 2
    classic_rating: float = 8.5
    rewatch_rating: float = 7.0
    rare_enabled: bool = True
    rarity: RarityRules = RarityRules()
    family_genres: tuple[str, ...] = ("Animation", "Family")
    favorite_tag: str = "favorite"
    local_root: str = "/data/media/"
    idle_limit: timedelta = timedelta(days=180)


DEFAULT_POLICY = DownloadPolicy()
