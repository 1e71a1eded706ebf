"""postlens: a Spark-native pipeline for social-media search results.

It splits stored search responses into enriched posts, lands delivered post
lines as hour-partitioned Parquet, loads an insert-only star schema (four
dimensions, four facts) and answers the dashboard questions (top hashtags,
most-followed users, posts per weekday, media mix, popularity tiers) plus a
set of operational and analytical reports.  Every step is a DataFrame plan
that runs on executors; nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
