"""Deterministic data splits. Assignment depends only on the key, not on row order or other rows."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

from forkcast.settings import DEFAULT_MARKET, Market

# The number of cross-validation folds.
FOLDS = 5


def hash_bucket(salt: str, key: Column | str, num_buckets: int) -> Column:
    """Assign a bucket in ``[0, num_buckets)`` from the first 32 bits of the MD5 of ``salt:key``."""
    digest = md5(concat(lit(f"{salt}:"), key))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )


def in_training_split(key: Column | str, market: Market = DEFAULT_MARKET) -> Column:
    """Check whether the key belongs to the market's training split."""
    return hash_bucket(str(market.split_seed), key, 100) < market.training_percent


def assign_fold(key: Column | str, num_folds: int = FOLDS) -> Column:
    """Assign the key a zero-based cross-validation fold, independent of the training split."""
    return hash_bucket("fold", key, num_folds)
