"""Spark-native market and social-sentiment research panel.

Price bars and social posts are normalised from landed source records, merged
into stored tables, scored and aggregated into 4-hour sentiment bars, joined
with price features and forward returns into one research panel, and checked
for data quality. Every step is a DataFrame transformation over all assets.
"""

__version__ = "0.1.0"
