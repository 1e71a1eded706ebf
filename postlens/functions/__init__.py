"""Column functions: built-in Spark expressions only, so every one of them
stays inside whole-stage code generation and no row visits Python."""

from postlens.functions.text import (
    HASHTAG_PATTERN, contains_word, extract_hashtags, strip_newlines, word_tokens,
)
from postlens.functions.values import (
    PLACEHOLDERS, array_length, as_counter, default_empty, empty_to_null,
    placeholder_to_null, to_string_maps,
)
from postlens.functions.time import (
    DAY_NAMES, ISO_INSTANT, hour_parts, is_weekend, parse_created_at,
    poll_round_start, weekday_name, weekday_number,
)
from postlens.functions.tiers import popularity_tier

__all__ = [
    "HASHTAG_PATTERN", "contains_word", "extract_hashtags", "strip_newlines", "word_tokens",
    "PLACEHOLDERS", "array_length", "as_counter", "default_empty", "empty_to_null",
    "placeholder_to_null", "to_string_maps",
    "DAY_NAMES", "ISO_INSTANT", "hour_parts", "is_weekend", "parse_created_at",
    "poll_round_start", "weekday_name", "weekday_number",
    "popularity_tier",
]
