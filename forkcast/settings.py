"""Market definitions, model hyperparameters and execution size thresholds."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Bounds of the rating scale, and the rating above which a review counts as a like.
MIN_RATING = 1
MAX_RATING = 5
LIKE_THRESHOLD = 2
# Percentage of ratings held out for evaluation, and the seed for the split.
HOLDOUT_PERCENT = 20
SPLIT_SEED = 42
# Number of recommendations shown to a user, and the number included in reports.
TOP_K = 10
REPORT_TOP_K = 20
# How far a score in an approximate top-k result may fall below the exact k-th score.
TOP_K_TOLERANCE = 0.01


@dataclass(frozen=True)
class Market:
    """Business filters, user filters and the train/holdout split for a recommender.

    Attributes:
        city: Exact city name. ``None`` models each city separately, and is supported only by
            queries whose default market is ``ALL_CITIES_MARKET``.
        anchor: Substring that a business's categories must contain. The label that matches it
            exactly carries no preference signal, so it is not used as a feature.
        min_review_count: Minimum listed review count for a business to be included.
        min_user_ratings: Minimum number of ratings for a user to count as active.
        held_out_percent: Percentage of ratings held out from training.
        split_seed: Seed for the hash-based train/holdout split.
    """

    city: str | None = "Montréal"
    anchor: str = "Restaurants"
    min_review_count: int = 6
    min_user_ratings: int = 5
    held_out_percent: int = HOLDOUT_PERCENT
    split_seed: int = SPLIT_SEED

    @property
    def training_percent(self) -> int:
        """Percentage of ratings used for training."""
        return 100 - self.held_out_percent

    @property
    def scope(self) -> list[str]:
        """Grouping columns for per-city models; empty for a single city."""
        return ["city"] if self.city is None else []

    @property
    def user_key(self) -> list[str]:
        """Columns that identify a user within a model."""
        return [*self.scope, "user_id"]


DEFAULT_MARKET = Market()
ALL_CITIES_MARKET = Market(city=None)


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for one alternating least squares (ALS) fit.

    Attributes:
        factors: Number of latent factors per user and restaurant.
        reg: L2 regularization strength, scaled by each user's or restaurant's rating count.
        iterations: Number of iterations, each solving for both user and restaurant factors.
        seed: Random seed for factor initialization.
        confidence: If set, values are treated as implicit feedback counts with this weight.
        blocks: Number of user blocks and of restaurant blocks. The default depends only on the
            rating count, because the block count also affects factor initialization.
    """

    factors: int = 20
    reg: float = 0.5
    iterations: int = 20
    seed: int = 123
    confidence: float | None = None
    blocks: int | None = None


DEFAULT_ALS = AlsSettings()
# Tuned by validation within the training set. A reg near 1 + confidence shrinks factors to zero.
IMPLICIT_ALS = AlsSettings(factors=10, reg=2.0, iterations=10, confidence=5.0)
# Small grid for checking sensitivity to regularization.
REGULARIZATION_GRID = tuple(AlsSettings(reg=reg) for reg in (0.1, 0.25, 0.5))
# Hyperparameters and training set sizes (as percentages of all ratings) for the learning curve.
LEARNING_CURVE_GRID = tuple(AlsSettings(reg=reg) for reg in (0.45, 0.5, 0.55))
LEARNING_CURVE_PERCENTS = (20, 40, 60, 80)
# Factor counts and regularization strengths for the end-to-end job's grid search.
TUNING_GRID = tuple(
    AlsSettings(factors=factors, reg=reg)
    for factors in (20, 30, 40, 50, 60, 70)
    for reg in (0.45, 0.5, 0.55)
)


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold at which a job switches strategy, configurable through the Spark conf."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast instead of shuffled.
BROADCAST_BYTES = SizeThreshold("spark.forkcast.broadcastBytes", 32 * 2**20)
# Skewed keys with more rows than this are split into slices of about this size.
SLICE_ROWS = SizeThreshold("spark.forkcast.sliceRows", 1_000_000)
# Maximum candidate vectors per task in a top-k search.
SEARCH_CELL_ROWS = SizeThreshold("spark.forkcast.searchCellRows", 2**19)
# Approximate nearest neighbour search uses an index above this many vectors.
INDEX_ROWS = SizeThreshold("spark.forkcast.indexRows", 25_000)
# Users with more likes than this are excluded from pair counting.
HEAVY_USER_LIKES = SizeThreshold("spark.forkcast.prolificLikes", 256)
# Maximum total ratings across concurrent grid search fits, unless a single fit needs more.
RATINGS_IN_FLIGHT = SizeThreshold("spark.forkcast.ratingsInFlight", 20_000_000)
# Maximum ratings per ALS block. Each task holds one block.
BLOCK_RATINGS = SizeThreshold("spark.forkcast.blockRatings", 5_000_000)
# Above this many ratings, ALS caches its factor vectors instead of shuffling them.
SHUFFLED_RATINGS = SizeThreshold("spark.forkcast.shuffledRatings", 250_000)
# Maximum rows per hash bucket of a stored table. A single-key lookup reads a whole bucket.
BUCKET_ROWS = SizeThreshold("spark.forkcast.bucketRows", 500_000)
# Maximum input bytes per streaming micro-batch.
TRIGGER_BYTES = SizeThreshold("spark.forkcast.triggerBytes", 64 * 2**30)
