"""Words of texts as runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Blank, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = r"[\x20\x09-\x0D]+"


def spaced_words(text: Column) -> Column:
    """The words of ``text`` in order, as they are written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ASCII_SPACE), "")
