"""Text functions: hashtag extraction, newline folding, whole-word search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is a Unicode letter, a Unicode digit or an underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

# A hashtag is a '#' that no word character precedes, followed by the longest
# run of word characters, kept only when that run holds an ASCII letter.  The
# greedy run with one mandatory ASCII letter matches the whole run exactly
# when it holds one, and nothing at that '#' otherwise.
HASHTAG_PATTERN = rf"(?<!{WORD_CHAR})#{WORD_CHAR}*[a-zA-Z]{WORD_CHAR}*"


def extract_hashtags(text: Column) -> Column:
    """Hashtags of a text in order, '#', case and repeats kept."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0)


def strip_newlines(text: Column) -> Column:
    """Every '\\n' becomes one space; '\\r' is kept."""
    return F.translate(text, "\n", " ")


def contains_word(text: Column, word: Column) -> Column:
    """True when ``word`` occurs in ``text`` as a whole word, ignoring case.

    Word boundaries are word characters as in hashtags, so the hashtag
    '#Sport' contains the word 'Sport'.  The term is quoted, so any regex
    metacharacters in it are taken literally.
    """
    pattern = F.concat(
        F.lit(f"(?iu)(?<!{WORD_CHAR})\\Q"), word, F.lit(f"\\E(?!{WORD_CHAR})")
    )
    return F.regexp_like(text, pattern)


def word_tokens(text: Column) -> Column:
    """Distinct lower-cased words of a text, a word being a maximal run of
    word characters.  A single-word term occurs in the text as a whole word,
    ignoring case, exactly when its lower case is one of these tokens, which
    turns term search into an equi-join."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}_]+")
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))
