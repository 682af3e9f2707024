"""Rules for raw text fields of customer exports.

A field is *blank* when it is NULL, empty or made only of white space (Unicode white space,
tabs and line breaks included). Typed conversion never rejects a line: a value that does not
follow its rule becomes NULL and is reported as a failed field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white space character, not only ASCII ones.
_BLANK = r"(?U)^\s*$"
_OUTER_SPACE = r"(?U)^\s+|\s+\z"
_DIGITS = r"(?U)^\s*([0-9]+)\s*$"
_ISO_DATE = r"(?U)^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"
_WHOLE_NUMBER = r"(?U)^\s*(-?[0-9]+)(\.0+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _c(col)
    return c.isNull() | c.rlike(_BLANK)


def is_whitespace_only(col: Column | str) -> Column:
    """True for non-empty text made only of white space."""
    c = _c(col)
    return (F.length(c) > 0) & c.rlike(_BLANK)


def blank_as_null(col: Column | str) -> Column:
    """The text itself, or NULL when it is blank; non-blank text is left exactly as is."""
    c = _c(col)
    return F.when(~is_blank(c), c)


def trimmed(col: Column | str) -> Column:
    """The text without white space at both ends (Unicode white space, tabs and line breaks)."""
    return F.regexp_replace(_c(col), _OUTER_SPACE, "")


def parse_id(col: Column | str) -> Column:
    """Digits only, after trimming white space, as ``bigint``; otherwise NULL."""
    c = _c(col)
    return F.when(c.rlike(_DIGITS), F.regexp_extract(c, _DIGITS, 1).try_cast("bigint"))


def parse_iso_date(col: Column | str) -> Column:
    """``YYYY-MM-DD`` naming a real calendar day, after trimming; otherwise NULL."""
    c = _c(col)
    return F.when(
        c.rlike(_ISO_DATE),
        F.try_to_date(F.regexp_extract(c, _ISO_DATE, 1), "yyyy-MM-dd"),
    )


def parse_whole_number(col: Column | str) -> Column:
    """Optional minus, digits and an optional point followed by zeros, as ``int``."""
    c = _c(col)
    return F.when(c.rlike(_WHOLE_NUMBER), F.regexp_extract(c, _WHOLE_NUMBER, 1).try_cast("int"))
