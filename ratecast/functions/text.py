"""Tokenization and lexicon-based sentiment scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four information separators. Excludes the zero-width space.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a run of non-whitespace. Java's built-in character class is several times faster than an explicit list.
_TOKEN = r"(?U)[^\s\x1c-\x1f]+"

# Default sentiment lexicon.
POSITIVE_WORDS = (
    "good",
    "great",
    "excellent",
    "happy",
    "love",
    "best",
    "fantastic",
    "like",
)
NEGATIVE_WORDS = ("bad", "worst", "poor", "sad", "hate", "terrible", "awful")


@dataclass(frozen=True)
class Lexicon:
    """Sentiment lexicon. Tokens are lowercased, so entries containing uppercase letters never match."""

    positive: tuple[str, ...] = POSITIVE_WORDS
    negative: tuple[str, ...] = NEGATIVE_WORDS

    def polarity(self, token: Column) -> Column:
        """Return 1 for a positive word, -1 for a negative word, and 0 otherwise."""
        return token.isin(*self.positive).cast("int") - token.isin(*self.negative).cast(
            "int"
        )

    def score(self, tokens: Column) -> Column:
        """Sum the polarities of an array of tokens, counting every occurrence."""
        return F.aggregate(
            tokens, F.lit(0), lambda acc, token: acc + self.polarity(token)
        )


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tokenize(text: Column) -> Column:
    """Lowercase and split on whitespace, keeping punctuation attached. Null text gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), 0)
