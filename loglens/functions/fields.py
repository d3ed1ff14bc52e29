"""Positional field access for delimited lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` on the literal separator ``sep``, keeping empty fields.

    ``F.split`` takes a regular expression, so the separator is escaped; the
    limit of -1 keeps trailing empty fields, as a positional parser expects.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, re.escape(sep), -1)


def field(parts: Column, position: int) -> Column:
    """Zero-based field of a split line, or null when the line is too short."""
    return F.get(parts, position)


def leading_field(line: Column | str, sep: str, position: int) -> Column:
    """Field ``position`` of a delimited line without splitting the whole line.

    ``substring_index`` scans only up to the wanted field and uses no regular
    expression, which matters for long lines when only an early field is read.
    Null when the line has too few fields.
    """
    col = F.col(line) if isinstance(line, str) else line
    head = F.substring_index(col, sep, position + 1)
    if position == 0:
        return head
    seps_in_head = (F.length(head) - F.length(F.replace(head, F.lit(sep), F.lit("")))) / len(sep)
    return F.when(seps_in_head == position, F.substring_index(head, sep, -1))
