"""What counts as a word in every corpus operator.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The text's words as UTF-8; ``lower`` lower-cases A-Z only.

    bytes.split() separates at exactly the blanks above.
    """
    raw = (text or "").encode()
    return (raw.translate(_LOWER) if lower else raw).split()


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
