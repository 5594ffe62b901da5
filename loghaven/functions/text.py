"""Text predicates used by validation and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(c) -> Column:
    """True when ``c`` holds a character other than white space.

    White space follows Java's ``Character.isWhitespace``: space, tab, line breaks and the
    Unicode space separators such as U+3000. A null value is blank.
    """
    return F.coalesce(_col(c).rlike(r"\P{javaWhitespace}"), F.lit(False))


def is_blank(c) -> Column:
    return ~not_blank(c)


def usable_tag(c, ignore: tuple[str, ...] = ("null",)) -> Column:
    """A value that may serve as an identifier: non-blank and not a placeholder text."""
    cond = not_blank(c)
    for word in ignore:
        cond = cond & (_col(c) != F.lit(word))
    return cond


def tag_or_null(c, ignore: tuple[str, ...] = ("null",)) -> Column:
    """The value itself when it is a usable identifier, else null."""
    return F.when(usable_tag(c, ignore), _col(c))


def any_identifier(cols) -> Column:
    """True when the identifiers joined (nulls as empty) with every ``null`` substring
    removed still hold a non-blank character."""
    joined = F.concat_ws("", *[_col(c) for c in cols])
    return not_blank(F.regexp_replace(joined, "null", ""))


def strip_trailing(c, sep: str) -> Column:
    """Remove every trailing occurrence of the one-character separator ``sep``."""
    pattern = "(" + _escape(sep) + r")+\z"
    return F.regexp_replace(_col(c), pattern, "")


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
