"""Text comparisons that ignore case, accents or trailing spaces.

The lab's warehouse compares text case- and accent-insensitively and ignores
trailing spaces.  Spark's ``UNICODE_CI_AI_RTRIM`` collation gives the same
equality, so constants such as control study names are matched through it.
Event type and role names only need case (and trailing-space) folding.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOSE_COLLATION = "UNICODE_CI_AI_RTRIM"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_in(c: str | Column, values: Iterable[str]) -> Column:
    """True when the text equals one of ``values`` ignoring case, accents and trailing spaces."""
    return F.collate(_col(c), LOOSE_COLLATION).isin(list(values))


def name_in(c: str | Column, values: Iterable[str]) -> Column:
    """True when a vocabulary name equals one of ``values`` ignoring case and trailing spaces."""
    folded = [v.lower().rstrip(" ") for v in values]
    return F.rtrim(F.lower(_col(c))).isin(folded)


def folded_name(c: str | Column) -> Column:
    """The name with case and trailing spaces folded, for mapping to report columns."""
    return F.rtrim(F.lower(_col(c)))
