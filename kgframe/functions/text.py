"""Column helpers for ids, trimming, lengths and language fallback."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the catalogues trim from both ends of ids and labels.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.trim(col_(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c) -> Column:
    """True when the text is empty or only characters U+0000 to U+0020 (null stays null)."""
    return F.length(trim_control(c)) == 0


def numeric_id(c, prefix: str) -> Column:
    """The number of an id such as ``Q42`` for prefix ``Q``; null unless prefix + digits."""
    return F.regexp_extract(col_(c), f"^{prefix}([0-9]+)\\z", 1).try_cast("bigint")


def digits_only(c) -> Column:
    """The number typed in a request subject: digits only once white space is trimmed."""
    t = trim_control(c)
    return F.when(t.rlike("^[0-9]+\\z"), t.try_cast("bigint"))


def code_points(c) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.length(col_(c))


def preferred_value(m, preferred: str = "en") -> Column:
    """The value under the preferred language, else under the smallest language code."""
    m = col_(m)
    return F.coalesce(
        F.try_element_at(m, F.lit(preferred)),
        F.try_element_at(m, F.array_min(F.map_keys(m))),
    )


def preferred_list(m, preferred: str = "en") -> Column:
    """The list under the preferred language, else the list of the smallest language code
    whose list is not empty."""
    m = col_(m)
    nonempty = F.map_filter(m, lambda k, v: F.size(v) > 0)
    return F.coalesce(
        F.when(F.size(F.try_element_at(m, F.lit(preferred))) > 0, F.try_element_at(m, F.lit(preferred))),
        F.try_element_at(nonempty, F.array_min(F.map_keys(nonempty))),
    )
