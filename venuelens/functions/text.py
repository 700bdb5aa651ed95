"""Column functions for strings: trimming, unquoting, splitting and tokens.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip outer U+0020 spaces only; tabs, newlines and no-break spaces stay."""
    return F.trim(_col(c))


def trim_blank(c: ColumnOrName) -> Column:
    """Strip outer spaces and tabs (and other ASCII white space)."""
    return F.regexp_replace(_col(c), r"^[\s]+|[\s]+\z", "")


def unquote_everywhere(c: ColumnOrName) -> Column:
    """Delete every ``u'`` and every ``'``: ``u'free'`` and ``'free'`` give ``free``.

    This is the ingest's unanchored rule, so ``'menu'`` loses its final ``u'`` too
    and gives ``men``; a bare ``None`` stays ``None``.
    """
    return F.regexp_replace(_col(c), "u?'", "")


def unquote_enclosing(c: ColumnOrName) -> Column:
    """Remove quoting only where it encloses the whole text (``'menu'`` gives ``menu``)."""
    return F.regexp_replace(_col(c), r"(?s)^u?'(.*)'\z", "$1")


def split_items(c: ColumnOrName, separator: str = ",") -> Column:
    """Array of the items of a delimited string, each with outer U+0020 removed.

    Empty items (``''``, trailing or doubled separators) are kept; null gives null.
    ``separator`` is literal text, not a pattern.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.transform(F.split(_col(c), pattern), lambda item: F.trim(item))


def space_tokens(c: ColumnOrName) -> Column:
    """Tokens of a text split at every single U+0020 space, each trimmed of spaces.

    Case, punctuation, newlines, tabs and no-break spaces stay inside tokens, and two
    adjacent spaces give an empty token.
    """
    return split_items(c, " ")


# Characters stripped from both ends of a token before counting words.
EDGE_PUNCTUATION = ".,!?:;)(\"'"


def word_tokens(c: ColumnOrName) -> Column:
    """Lower-cased space tokens with outer punctuation stripped and empty ones dropped."""
    stripped = F.transform(space_tokens(F.lower(_col(c))), lambda t: F.btrim(t, F.lit(EDGE_PUNCTUATION)))
    return F.filter(stripped, lambda t: t != F.lit(""))


def lower_nonempty_tokens(c: ColumnOrName) -> Column:
    """Lower-cased space tokens with empty tokens dropped (punctuation kept)."""
    return F.filter(space_tokens(F.lower(_col(c))), lambda t: t != F.lit(""))


def utf8_byte_sum(c: ColumnOrName) -> Column:
    """Sum of the UTF-8 bytes of a string, used for stable hold-out splits."""
    as_bytes = F.transform(
        F.split(F.hex(F.encode(_col(c), "UTF-8")), "(?<=\\G..)"),
        lambda h: F.conv(h, 16, 10).cast("long"),
    )
    return F.aggregate(F.filter(as_bytes, lambda b: b.isNotNull()), F.lit(0).cast("long"),
                       lambda acc, b: acc + b)
