"""Text cleaning and tokenising as Spark Column expressions.

Everything here is built from JVM-side built-ins, so it stays inside
whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set a classic "trim" removes at both ends.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# A hashtag: '#' followed by lower-case ASCII letters or digits.  Matching runs
# on lower-cased text, so it ends at '_', an accent or any other character.
HASHTAG_PATTERN = "#[a-z0-9]+"

# A purely alphabetic token, anchored at the very start and end of the string
# (\A and \z, so a trailing line break does not slip through as it would
# with ^ and $).
ALPHABETIC_PATTERN = r"\A[a-z]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Remove characters U+0000-U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def squeeze_spaces(c: Column | str) -> Column:
    """Collapse every run of U+0020 spaces to a single space."""
    return F.regexp_replace(_col(c), " {2,}", " ")


def normalize_spaces(c: Column | str, squeeze: bool = True) -> Column:
    """Trim control characters and spaces, then optionally collapse space runs."""
    trimmed = trim_controls(c)
    return squeeze_spaces(trimmed) if squeeze else trimmed


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Map each non-ASCII code point to the ASCII part of its NFD form.

    The table is derived from the Unicode database rather than written out:
    a code point qualifies when its canonical decomposition keeps exactly one
    ASCII character (its base letter), as in 'é' -> 'e'.  Code points that
    are not in the table are deleted by :func:`fold_ascii`.
    """
    src, dst = [], []
    for cp in range(0x80, 0x30000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        ascii_part = [d for d in decomposed if ord(d) < 0x80]
        if len(ascii_part) == 1:
            src.append(ch)
            dst.append(ascii_part[0])
    return "".join(src), "".join(dst)


def fold_ascii(c: Column | str) -> Column:
    """Unicode NFD followed by deletion of every non-ASCII code point.

    Accented letters keep their base letter; emoji, no-break spaces and
    letters without an ASCII base (such as 'ß' or 'ø') disappear.
    """
    src, dst = _fold_table()
    return F.regexp_replace(F.translate(_col(c), src, dst), r"[^\x00-\x7F]", "")


def split_keep_inner(c: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empties.

    Leading and inner empty strings stay, as in ``"a  b" -> [a, "", b]``.
    An input made only of separators gives one empty string.
    """
    escaped = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return F.split(F.regexp_replace(_col(c), escaped + r"+\z", ""), escaped)


def tokens(c: Column | str) -> Column:
    """Tokens of a text split on single spaces, trailing empty tokens dropped."""
    return split_keep_inner(c, " ")


def hashtags(c: Column | str, pattern: str = HASHTAG_PATTERN) -> Column:
    """Every non-overlapping match of ``pattern``, repeats included."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def is_alphabetic(c: Column | str) -> Column:
    """True when the whole token matches ``[a-z]+``."""
    return _col(c).rlike(ALPHABETIC_PATTERN)
