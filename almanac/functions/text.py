"""Character-level column expressions used to cut fixed-width lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set a Java-style string trim strips from both ends.
# Tabs and other controls go; the no-break space U+00A0 stays.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))


def control_trim(text: Column) -> Column:
    """Strip characters U+0000..U+0020 from both ends, leaving inner characters alone."""
    return F.btrim(text, F.lit(TRIM_CHARACTERS))


def line_length(text: Column) -> Column:
    """Length of a line in characters (code points), not bytes."""
    return F.length(text)


def slice_text(text: Column, start: int, end: int | None) -> Column:
    """Characters ``[start, end)`` of a line, 0-based and half-open; ``end=None`` runs to the end.

    A slice that starts at or past the end of the line is null; one that ends past it keeps
    what exists.
    """
    if end is None:
        piece = F.substr(text, F.lit(start + 1))
    else:
        piece = F.substring(text, start + 1, end - start)
    return F.when(F.length(text) > start, piece)
