"""Words of a text: maximal runs of characters other than space, tab, newline,
vertical tab, form feed and carriage return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The text's words in order; an empty array for null."""
    spaced = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def count_of(text: Column, characters: str) -> Column:
    """How many of the text's code points are one of ``characters``."""
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return F.length(text) - F.length(rest)
