"""Column expressions shared by the parsers and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from loglens.functions.fields import field, leading_field, split_fields
from loglens.functions.ip import ipv4_to_number
from loglens.functions.text import split_words
from loglens.functions.timefmt import parse_compact_time, parse_game_time, truncate_wall_clock

__all__ = [
    "field",
    "leading_field",
    "split_fields",
    "ipv4_to_number",
    "split_words",
    "parse_compact_time",
    "parse_game_time",
    "truncate_wall_clock",
]
