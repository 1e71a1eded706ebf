"""Popularity tier of an account by its follower count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier names, most popular first.
TIERS = ("High", "Middle", "Low")


def popularity_tier(followers: Column, middle: int = 1000, high: int = 5000) -> Column:
    """'High' above ``high`` followers, 'Middle' from ``middle`` to ``high``
    inclusive, otherwise 'Low' (an unknown count too)."""
    return (
        F.when(followers > high, F.lit("High"))
        .when(followers >= middle, F.lit("Middle"))
        .otherwise(F.lit("Low"))
    )
