"""Dictionary encoding with small, fixed code tables.

A code table of a few dozen names is inlined into the plan as a literal map, so encoding
needs neither a join nor a broadcast.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_map(codes: dict) -> Column:
    if not codes:
        raise ValueError("a code table must not be empty")
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes.items()))


def code_lookup(codes: dict, name: Column) -> Column:
    """The code of ``name`` in ``codes``, null when the name is not listed (or null)."""
    return F.try_element_at(code_map(codes), name)
