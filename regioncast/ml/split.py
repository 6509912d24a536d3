"""A reproducible train/test split of a daily series.

``randomSplit`` depends on partition layout and row order even when seeded.  Here a day trains
when a multiplicative hash of its day number and the (scrambled) seed falls below ``fraction``
of the 32-bit range, so the choice depends only on the date and the seed.  Consecutive days are
spread evenly by the hash, so every stretch of the series is represented in both parts.

As in the original workflow, the model is fitted on the train days only and not refitted on all
days, so the holdout error measures interpolation between observed days, not forecast skill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Knuth's multiplicative hashing constant (2^32 divided by the golden ratio).
_GOLDEN = 2654435761
_RANGE = 1 << 32


def scramble_seed(seed: int) -> int:
    """Spread nearby user seeds apart (splitmix64 finaliser), reduced to 32 bits."""
    z = (int(seed) + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
    z = ((z ^ (z >> 30)) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
    z = ((z ^ (z >> 27)) * 0x94D049BB133111EB) & 0xFFFFFFFFFFFFFFFF
    return (z ^ (z >> 31)) % _RANGE


def split_column(date_col: str = "date", fraction: float = 0.8, seed: int = 42):
    """``'train'`` or ``'test'`` for a date, from the date and the seed only."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in 0..1, got {fraction}")
    bucket = F.pmod(
        F.unix_date(F.col(date_col)).cast("long") * F.lit(_GOLDEN) + F.lit(scramble_seed(seed)),
        F.lit(_RANGE),
    )
    threshold = round(fraction * _RANGE)
    return F.when(bucket < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(series: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """The series with a ``split`` column (``train`` / ``test``)."""
    return series.withColumn("split", split_column("date", fraction, seed))
