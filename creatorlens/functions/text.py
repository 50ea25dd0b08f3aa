"""Title text expressions: tokens, n-grams, shape, punctuation and lexicon sentiment."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorlens.functions.columns import WS_CLASS, clip, col_or, strip_ws

# Tokens are runs of ASCII letters, digits and apostrophes in the lower-cased text.
TOKEN_PATTERN = r"[a-z0-9']+"

# Positive title words counted by the sentiment feature (32 words).
POSITIVE_WORDS = (
    "best", "better", "win", "wins", "winning", "amazing", "awesome", "insane",
    "huge", "massive", "fast", "faster", "ultimate", "perfect", "easy", "easier",
    "success", "successful", "love", "great", "crazy", "smart", "strong", "pro",
    "elite", "broken", "op", "god", "legendary", "top", "ranked", "new",
)

# Negative title words counted by the sentiment feature (28 words).
NEGATIVE_WORDS = (
    "worst", "bad", "terrible", "awful", "hard", "hardest", "hate", "brokenhearted",
    "fail", "failed", "failing", "mistake", "problem", "problems", "wrong", "slow",
    "slower", "weak", "nerf", "dead", "dying", "lost", "loss", "scam", "warning",
    "avoid", "impossible", "never",
)


def title_tokens(title: str | Column) -> Column:
    """array<string> of tokens; a NULL title gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(col_or(title), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def ngrams(tokens: str | Column, n: int) -> Column:
    """Adjacent n-token phrases joined by one space, in order; empty when too short."""
    t = col_or(tokens)
    return F.when(
        F.size(t) >= n,
        F.transform(
            F.sequence(F.lit(1), F.size(t) - (n - 1)),
            lambda i: F.array_join(F.slice(t, i, n), " "),
        ),
    ).otherwise(F.array().cast("array<string>"))


def phrases(tokens: str | Column, max_n: int = 3) -> Column:
    """Bigrams and, when ``max_n`` is 3, trigrams of a token array."""
    out = ngrams(tokens, 2)
    for n in range(3, max_n + 1):
        out = F.concat(out, ngrams(tokens, n))
    return out


def _count_in(tokens: Column, words: Iterable[str]) -> Column:
    words = list(words)
    return F.size(F.filter(tokens, lambda x: x.isin(words)))


def sentiment(title: str | Column, positive: Iterable[str] = POSITIVE_WORDS, negative: Iterable[str] = NEGATIVE_WORDS) -> Column:
    """(positive - negative) / tokens, repeats counted, 0 without tokens, clipped to [-1, 1]."""
    toks = title_tokens(title)
    n = F.size(toks)
    score = (_count_in(toks, positive) - _count_in(toks, negative)).cast("double") / n.cast("double")
    return clip(F.when(n > 0, score).otherwise(F.lit(0.0)), -1.0, 1.0)


def code_points(c: str | Column) -> Column:
    """Number of Unicode code points (``length`` counts code points, not UTF-16 units)."""
    return F.length(col_or(c))


def shape_columns(title: str | Column) -> dict[str, Column]:
    """Length, word count, case and digit ratios, punctuation counts and flags."""
    t = F.coalesce(col_or(title), F.lit(""))
    length = F.least(code_points(t), F.lit(250))
    words = F.least(F.size(F.filter(F.split(t, WS_CLASS + "+"), lambda w: w != "")), F.lit(60))
    upper = F.regexp_count(t, F.lit(r"[A-Z]"))
    digits = F.regexp_count(t, F.lit(r"\p{Nd}"))
    exclaim = F.regexp_count(t, F.lit(r"!"))
    question = F.regexp_count(t, F.lit(r"\?"))

    def ratio(x: Column) -> Column:
        return F.when(length > 0, F.least(F.lit(1.0), x.cast("double") / length.cast("double"))).otherwise(F.lit(0.0))

    return {
        "title_len": length.cast("int"),
        "title_words": words.cast("int"),
        "title_upper_ratio": ratio(upper),
        "title_digit_ratio": ratio(digits),
        "title_exclaim_count": F.least(exclaim, F.lit(10)).cast("int"),
        "title_question_count": F.least(question, F.lit(10)).cast("int"),
        "title_has_number": (digits > 0).cast("int"),
        "title_has_question": (question > 0).cast("int"),
        "title_has_exclaim": (exclaim > 0).cast("int"),
    }


def title_to_query(title: str | Column, max_tokens: int = 10, min_len: int = 3, fallback_chars: int = 80) -> Column:
    """Text query built from a title: its first long tokens, else the stripped title prefix."""
    toks = F.slice(F.filter(title_tokens(title), lambda x: F.length(x) >= min_len), 1, max_tokens)
    joined = F.nullif(F.array_join(toks, " "), F.lit(""))
    fallback = F.nullif(F.substring(strip_ws(col_or(title)), 1, fallback_chars), F.lit(""))
    return F.when(col_or(title).isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(joined, fallback))
