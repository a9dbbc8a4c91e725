"""Column expressions for words: tokens, normalisation, case mapping, stop words.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen.  Spark's ``lower``/``upper`` follow the full Unicode rules (``İ`` lowers
to ``i`` plus U+0307, a word-final ``Σ`` to ``ς``, ``ß`` uppers to ``SS``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators.
# Vertical tab and no-break space are token characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# The default English stop-word list of the stop-word remover (153 words).
DEFAULT_STOP_WORDS = tuple(
    """
    a about above after again against all am an and any are as at be because been before being below
    between both but by could did do does doing down during each few for from further had has have
    having he he'd he'll he's her here here's hers herself him himself his how how's i i'd i'll i'm i've
    if in into is it it's its itself let's me more most my myself nor of on once only or other ought our
    ours ourselves out over own same she she'd she'll she's should so some such than that that's the
    their theirs them themselves then there there's these they they'd they'll they're they've this those
    through to too under until up very was we we'd we'll we're we've were what what's when when's where
    where's which while who who's whom why why's with would you you'd you'll you're you've your yours
    yourself yourselves
    """.split()
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Array of the raw tokens of ``text`` in order; NULL or blank text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def normalize_word(token: str | Column) -> Column:
    """The top-words normalisation of one token.

    A token containing an ASCII apostrophe followed by a lower-case ``s`` keeps
    the text before its first apostrophe that is not its first character (all of
    it when there is none).  Any other token keeps only its ASCII letters.  The
    result is lower-cased; it may be empty, and callers drop empty words.
    """
    t = _col(token)
    return F.lower(
        F.when(t.contains("'s"), F.regexp_extract(t, r"^'?[^']*", 0)).otherwise(
            F.regexp_replace(t, r"[^a-zA-Z]", "")
        )
    )


def letter_bucket(token: str | Column) -> Column:
    """``A_M`` when the upper-cased token sorts before ``N``, else ``N_Z``.

    Comparing against a single ASCII character gives the same answer in UTF-8
    byte order as in UTF-16 code-unit order.
    """
    return F.when(F.upper(_col(token)) < F.lit("N"), F.lit("A_M")).otherwise(F.lit("N_Z"))


def full_match(token: str | Column, pattern: str) -> Column:
    """True when ``pattern`` matches the whole token (``.`` also matches line breaks)."""
    return _col(token).rlike(f"(?s)\\A(?:{pattern})\\z")
