"""Batch job configuration. The defaults are the values used in production."""

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

from shelfrank.functions.validity import MAX_RATING, MIN_INTERACTIONS, MIN_RATING

REGRESSION = "regression"
LAMBDARANK = "lambdarank"
NO_LIMIT = -1


@dataclass(frozen=True)
class ColumnNames:
    """Input column names used for training and evaluation."""

    user: str = "user_id"
    item: str = "isbn"
    rating: str = "rating"
    prediction: str = "prediction"


@dataclass(frozen=True)
class RawFiles:
    """Names of the three exports in the raw directory. Each is a CSV file or a directory of CSV files."""

    ratings: str = "ratings.csv"
    users: str = "users.csv"
    books: str = "books.csv"


@dataclass(frozen=True)
class CleaningConfig:
    """Thresholds for filtering training ratings. ``min_rating=1`` excludes books that were read but not rated."""

    min_rating: int = MIN_RATING
    max_rating: int = MAX_RATING
    min_user_ratings: int = MIN_INTERACTIONS
    min_book_ratings: int = MIN_INTERACTIONS


@dataclass(frozen=True)
class SplitConfig:
    """Training and validation fractions of the ratings; the remainder is the test split.

    A ``stable`` split depends only on the seed and the user-book pair. Otherwise rows are assigned randomly, and
    a seed reproduces the split only if the ratings and their partitioning are unchanged.
    """

    train: float = 0.8
    validation: float = 0.1
    seed: int = 42
    stable: bool = True

    def __post_init__(self) -> None:
        if self.train <= 0 or self.validation < 0 or self.train + self.validation > 1:
            raise ValueError(
                "train must be positive, validation not negative, and their sum at most 1"
            )


@dataclass(frozen=True)
class AlsConfig:
    """Alternating least squares (ALS) settings.

    With ``implicit``, a rating is treated as implicit feedback with confidence ``1 + alpha * rating`` instead of
    a target value.

    The last four settings only affect execution. Unset block counts are derived from the number of ratings. An id
    with more than ``shard_ratings`` ratings is sharded across multiple blocks.
    """

    rank: int = 20
    iterations: int = 15
    regularization: float = 0.1
    implicit: bool = False
    alpha: float = 1.0
    seed: int = 42
    user_blocks: int | None = None
    item_blocks: int | None = None
    shard_ratings: int = 200_000
    checkpoint_interval: int = 5

    def __post_init__(self) -> None:
        if self.iterations < 1 or self.regularization <= 0:
            raise ValueError("iterations and regularization must be positive")


@dataclass(frozen=True)
class BoosterConfig:
    """Settings for gradient-boosted trees that minimize rating error or maximize per-user NDCG.

    Both ``max_leaves`` and ``max_depth`` apply; a depth of -1 means unlimited. NDCG is computed over a user's full
    list unless ``ndcg_depth`` sets a cutoff.
    """

    objective: str = REGRESSION
    trees: int = 50
    learning_rate: float = 0.1
    max_leaves: int = 32
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    feature_fraction: float = 0.8
    row_fraction: float = 0.8
    ndcg_depth: int | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.objective not in (REGRESSION, LAMBDARANK):
            raise ValueError(
                f"objective must be {REGRESSION!r} or {LAMBDARANK!r}, not {self.objective!r}"
            )
        if self.trees < 1 or self.max_leaves < 2:
            raise ValueError(
                "there must be at least one tree, with at least two leaves"
            )
        if self.max_depth < 1 and self.max_depth != NO_LIMIT:
            raise ValueError(f"max_depth must be positive, or {NO_LIMIT} for no limit")
        if not all(
            0 < value <= 1
            for value in (self.learning_rate, self.feature_fraction, self.row_fraction)
        ):
            raise ValueError(
                "the learning rate and both fractions must be above 0 and at most 1"
            )

    @property
    def depth_limit(self) -> int:
        """The effective maximum depth given ``max_leaves`` and ``max_depth``."""
        return (
            self.max_leaves - 1
            if self.max_depth == NO_LIMIT
            else min(self.max_depth, self.max_leaves - 1)
        )


@dataclass(frozen=True)
class Settings:
    """Complete configuration for a rebuild."""

    files: RawFiles = RawFiles()
    cleaning: CleaningConfig = CleaningConfig()
    split: SplitConfig = SplitConfig()
    als: AlsConfig = AlsConfig()
    booster: BoosterConfig = BoosterConfig()

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load a local TOML file with one section per field. Omitted settings use their defaults."""
        sections = tomllib.loads(Path(path).read_text())
        section_types = {f.name: f.type for f in fields(cls)}
        if unknown := sections.keys() - section_types.keys():
            raise ValueError(
                f"unknown sections in {path}: {', '.join(sorted(unknown))}"
            )
        return cls(
            **{name: section_types[name](**values) for name, values in sections.items()}
        )
