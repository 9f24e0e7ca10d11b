"""Fixed domain settings: the tracked assets, bar intervals and social sources.

These are small, fixed lists. Operators turn them into literal Spark
expressions or tiny lookup DataFrames; nothing here grows with the data.
"""

from __future__ import annotations

# Tracked assets, in priority order. Order matters: a post that mentions
# several assets is tagged with the one that comes first in this list.
ASSETS: tuple[str, ...] = (
    "BTC", "ETH", "BNB", "SOL", "XRP",
    "DOGE", "ADA", "AVAX", "SHIB", "TON",
    "LINK", "DOT", "POL", "LTC", "BCH",
    "UNI", "ATOM", "XLM", "ICP", "FIL",
)

# Bar interval labels and their length in seconds. Any other label is invalid.
INTERVAL_SECONDS: dict[str, int] = {
    "1m": 60,
    "5m": 300,
    "15m": 900,
    "1h": 3600,
    "4h": 14400,
    "1d": 86400,
}

# The panel's series: one exchange and one bar length.
PANEL_EXCHANGE = "binance"
PANEL_INTERVAL = "4h"
BAR_SECONDS = 14400
DAY_SECONDS = 86400

# General forum communities, in the order they are polled.
GENERAL_SUBREDDITS: tuple[str, ...] = (
    "CryptoCurrency", "Bitcoin", "ethereum", "SatoshiStreetBets",
    "altcoin", "CryptoMarkets", "solana", "cardano", "dogecoin",
)

# Each asset's own communities, in order. A community listed under several
# assets belongs to the first asset that lists it.
ASSET_SUBREDDITS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("BTC", ("Bitcoin", "CryptoCurrency")),
    ("ETH", ("ethereum", "CryptoCurrency")),
    ("SOL", ("solana", "CryptoCurrency")),
    ("ADA", ("cardano",)),
    ("DOGE", ("dogecoin", "SatoshiStreetBets")),
    ("LINK", ("Chainlink",)),
    ("DOT", ("dot",)),
    ("POL", ("0xPolygon",)),
    ("AVAX", ("Avax",)),
    ("UNI", ("UniSwap",)),
)


# Text limits applied when posts are parsed.
MIN_TEXT_CHARS = 20
SUBMISSION_MAX_CHARS = 4000
COMMENT_MAX_CHARS = 2000
TWEET_MAX_CHARS = 1000

# Sentiment settings.
DEFAULT_MODEL = "finbert"
LEXICON_MODEL = "lexicon"
MIN_POSTS_PER_BAR = 5
BULL_THRESHOLD = 0.05
BEAR_THRESHOLD = -0.05
LEXICON_NORMALIZER = 15.0

# Quality settings.
OUTLIER_ZSCORE = 4.0
PRICE_GAP_HIGH = 3.0
PRICE_GAP_LOW = 0.33
TIME_GAP_HOURS = 8.0

# Collection windows.
BACKFILL_LOOKBACK_DAYS = 365
INCREMENTAL_FIRST_DAYS = 30
ARCHIVE_SEARCH_DAYS = 30
ARCHIVE_MAX_TWEETS = 2000
ARCHIVE_MIN_LIKES = 2
RECENT_HOURS = 4
RECENT_MAX_RESULTS = 500
FEED_LIMIT = 100
THREAD_POST_LIMIT = 50
THREAD_COMMENT_LIMIT = 20
