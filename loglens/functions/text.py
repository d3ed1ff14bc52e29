"""Word splitting with the project's token rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column | str) -> Column:
    """Tokens of a line as an array, split on the single space U+0020 only.

    Trailing spaces are removed first, so they make no empty tokens; leading and
    doubled spaces do. A line of only spaces has no tokens, while an empty line
    has one empty token. Tabs, no-break spaces, case and punctuation stay inside
    tokens unchanged.
    """
    col = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(col)  # rtrim removes U+0020 only
    only_spaces = (trimmed == F.lit("")) & (col != F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))
