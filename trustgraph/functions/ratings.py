"""Star ratings and the signed edge score.

A review's stars (1 to 5 by default) become a signed score in [-1, 1]:
``score = 2 * (stars - low) / (high - low) - 1``, so 1, 2, 3, 4 and 5 stars give
-1, -0.5, 0, 0.5 and 1.  The rescaling does not clamp; validity is a separate test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_STARS = 1.0
HIGH_STARS = 5.0


def signed_score(stars: str | Column, low: float = LOW_STARS, high: float = HIGH_STARS) -> Column:
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.lit(2.0) * (s - F.lit(low)) / F.lit(high - low) - F.lit(1.0)


def rating_is_valid(stars: str | Column, low: float = LOW_STARS, high: float = HIGH_STARS) -> Column:
    """True when the stars are present and within [low, high]; never null.

    Written as plain comparisons (no ``coalesce``) so the test, and its negation for the
    quarantine, reach the Parquet scan as pushed filters.
    """
    s = F.col(stars) if isinstance(stars, str) else stars
    return s.isNotNull() & (s >= F.lit(low)) & (s <= F.lit(high))


def normalize_rating(reviews: DataFrame, stars: str = "overall", low: float = LOW_STARS,
                     high: float = HIGH_STARS, user: str = "reviewer_id",
                     product: str = "asin") -> DataFrame:
    """Every review with stars present, rescaled without clamping or deduplication."""
    return (reviews.where(F.col(stars).isNotNull())
            .select(F.col(user).alias("user_id"), F.col(product).alias("product_id"),
                    F.col(stars).cast("double").alias("stars"),
                    signed_score(stars, low, high).alias("score")))
