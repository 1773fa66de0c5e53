"""UUIDs held as 16 bytes in the event log and as text in the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_text_to_bin(c: str | Column) -> Column:
    """The 16 bytes of a textual UUID, ignoring hyphens and case.

    Anything that is not exactly 32 hex digits once hyphens are removed gives
    NULL, so malformed warehouse UUIDs never join (``unhex`` alone would pad
    odd-length input).
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, "-", "")
    return F.when(digits.rlike("^[0-9a-fA-F]{32}$"), F.unhex(digits))


def uuid_bin_to_text(c: str | Column) -> Column:
    """Lower-case hyphenated 8-4-4-4-12 text of a 16-byte UUID."""
    col = F.col(c) if isinstance(c, str) else c
    h = F.lower(F.hex(col))
    return F.when(
        F.length(h) == 32,
        F.concat_ws(
            "-",
            F.substring(h, 1, 8),
            F.substring(h, 9, 4),
            F.substring(h, 13, 4),
            F.substring(h, 17, 4),
            F.substring(h, 21, 12),
        ),
    )
