"""Text clean-up expressions.

White space follows Python's ``str.isspace``: the Unicode White_Space
characters plus the four ASCII information separators U+001C..U+001F.
Java regular expressions need ``(?U)`` for ``\\s`` to cover Unicode spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character, and one non-white-space character.
WS = r"[\s\x1c-\x1f]"
NWS = r"[^\s\x1c-\x1f]"

_OUTER_WS = r"(?U)^" + WS + r"+|" + WS + r"+$"

# The character a decoder puts in place of bytes it could not decode.
REPLACEMENT_CHAR = "�"


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, Unicode)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _OUTER_WS, "")


def drop_replacement_chars(col: Column | str) -> Column:
    """Remove undecodable bytes and every U+FFFD, leaving all else as it is.

    Text read straight from files may still hold invalid UTF-8 bytes; they
    are first turned into U+FFFD, then all U+FFFD are removed.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.make_valid_utf8(c), F.lit(REPLACEMENT_CHAR), F.lit(""))


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is kept exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def nonempty(col: Column) -> Column:
    """NULL for an empty string, which is what a failed regexp_extract returns."""
    return F.nullif(col, F.lit(""))


def evaluate_once(df, keep, named: dict) -> "DataFrame":
    """Add columns computed exactly once per row, even under later filters.

    Catalyst pushes a filter below the projection that defines its columns by
    copying their expressions into the predicate, which would run a regex
    twice per row.  Columns produced by a generator (here ``inline`` of a
    one-element array) cannot be copied that way, so filters on them stay
    above this step.
    """
    cols = [F.col(c) for c in keep]
    return df.select(*cols, F.inline(F.array(F.struct(*[e.alias(n) for n, e in named.items()]))))
