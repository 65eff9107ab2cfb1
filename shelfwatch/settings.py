"""Data collection settings: markets, the crawl grid and fetch queue sizes."""

from __future__ import annotations

import string
from dataclasses import dataclass
from datetime import datetime, timedelta

STORES = ("play", "apple")


@dataclass(frozen=True)
class Markets:
    """Play markets to fetch: app details in the home country, plus paid app prices in the extra countries."""

    home_country: str = "us"
    language: str = "en"
    extra_countries: tuple[str, ...] = ("gb", "de", "fr", "it", "ru", "jp", "in", "br")

    def __post_init__(self) -> None:
        if len(set(self.countries)) != len(self.countries):
            raise ValueError(f"a country is named twice: {self.countries}")

    @property
    def countries(self) -> tuple[str, ...]:
        return (self.home_country, *self.extra_countries)


@dataclass(frozen=True)
class Freshness:
    """Staleness threshold: an app is stale if it was last checked more than ``max_age`` before ``as_of``.

    ``as_of`` defaults to the time of the latest check in the app's store.
    """

    max_age: timedelta = timedelta(days=30)
    as_of: datetime | None = None


DEFAULT_MARKETS = Markets()
DEFAULT_FRESHNESS = Freshness()

# The Apple genre ids to crawl, as inclusive ranges, and the index letters of each genre listing.
GENRE_RANGES = (
    (6000, 6018),
    (6020, 6024),
    (7001, 7009),
    (7011, 7019),
    (13001, 13015),
    (13017, 13021),
    (13023, 13030),
)
CRAWL_GENRES = tuple(
    genre for first, last in GENRE_RANGES for genre in range(first, last + 1)
)
CRAWL_LETTERS = (*string.ascii_uppercase, "*")

APPLE_STOREFRONT = "https://apps.example.com/us"

PLAY_QUEUE_SIZE = 1_000
PLAY_MAX_RETRIES = 10
APPLE_BATCH_SIZE = 100
APPLE_QUEUE_SIZE = 10_000
