"""Column functions over text: line splitting, tokens and card titles.

All of them are built from Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a line before it is split.
_EDGE_SPACE = r"^\s+|\s+$"
# A decimal integer field: ASCII digits only, no sign, no padding.
_DECIMAL = r"^[0-9]+$"
# Token separators: anything that is not a Unicode letter or digit.
_NON_WORD = r"[^\p{L}\p{Nd}]+"


def trim_ws(col: Column) -> Column:
    """Remove white space (spaces, tabs, line ends) at both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def split_pipe(col: Column) -> Column:
    """Split on '|' with no quoting; empty fields, also trailing ones, are kept."""
    return F.split(col, r"\|", -1)


def is_decimal(col: Column) -> Column:
    """True when the text is a non-empty run of ASCII digits."""
    return F.coalesce(col.rlike(_DECIMAL), F.lit(False))


def decimal_int(col: Column) -> Column:
    """Text to int when it is a decimal integer within int range, else null."""
    return F.when(is_decimal(col), col.try_cast("int"))


def tokens(col: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits, in text order.

    Null or token-free text gives an empty array.
    """
    parts = F.split(F.coalesce(col, F.lit("")), _NON_WORD, -1)
    return F.transform(F.filter(parts, lambda t: t != F.lit("")), F.lower)


def card_title(col: Column, width: int = 20) -> Column:
    """The first ``width`` characters (code points) of a title."""
    return F.substring(col, 1, width)


def concat_key(left: Column, right: Column) -> Column:
    """Decimal text of two ids run together with no separator ('1','11' -> '111')."""
    return F.concat_ws("", left.cast("string"), right.cast("string"))
