"""Parsers from raw log lines to typed tables.

Each parser works on a DataFrame of raw lines (batch or streaming) and keeps
the line's identifier, so rejected lines can be quarantined with it. Bad fields
become nulls through ``try_cast`` and ``get``; they never fail the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import (field, ipv4_to_number, leading_field, parse_compact_time, parse_game_time,
                               split_fields)

MAX_IPV4 = 4294967295


class Parsed(NamedTuple):
    """Parsed rows together with the raw lines that could not be parsed."""

    rows: DataFrame
    rejects: DataFrame


# --- access log ------------------------------------------------------------

def parse_access_log(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """``(line_id, ip, ip_num)`` per access line; ``ip`` is field 1 of ``a|b|...``."""
    ip = leading_field(value_col, "|", 1)
    return lines.select(F.col(id_col).alias("line_id"), ip.alias("ip"),
                        ipv4_to_number(ip).alias("ip_num"))


def parse_access_log_times(lines: DataFrame, id_col: str = "line_id",
                           value_col: str = "value") -> DataFrame:
    """``(line_id, time, ip_num)``: the access time (field 0) and the address number."""
    return lines.select(F.col(id_col).alias("line_id"),
                        parse_compact_time(leading_field(value_col, "|", 0)).alias("time"),
                        ipv4_to_number(leading_field(value_col, "|", 1)).alias("ip_num"))


# --- IP rules --------------------------------------------------------------

def _unsigned32(text: Column) -> Column:
    """Decimal digit text with a value in 0..2^32-1 as bigint, else null."""
    digits = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    return F.when(text.rlike(r"^[0-9]+\z") & (F.length(digits) <= 10), digits.try_cast("bigint"))


def _rule_fields(lines: DataFrame, value_col: str) -> DataFrame:
    parts = split_fields(value_col, "|")
    start = _unsigned32(field(parts, 2))
    end = _unsigned32(field(parts, 3))
    valid = ((F.size(parts) >= 7) & start.isNotNull() & end.isNotNull()
             & (start <= MAX_IPV4) & (end <= MAX_IPV4) & (start <= end))
    return lines.select("*", start.alias("start_num"), end.alias("end_num"),
                        field(parts, 6).alias("province"),
                        F.coalesce(valid, F.lit(False)).alias("_valid"))


def distinct_disjoint_rules(rules: DataFrame, bin_bits: int = 16, check_overlaps: bool = True) -> DataFrame:
    """Distinct ``rules``, failing the job if two different rules share an address.

    Each rule is exploded into the fixed-width address bins (``address >>
    bin_bits``) it touches and the bins are shuffled once. Within a bin, rules
    ordered by ``(start, end, province)`` put exact repeats next to each other,
    so they are dropped by comparing each row with the one before it. Two
    overlapping rules share an address and therefore a bin, and a rule overlaps
    an earlier one exactly when its start is not above the largest end seen
    before it there. Each rule is finally kept once, from the bin holding its
    start, so no join back is needed. The work spreads over up to
    2^(32 - bin_bits) bins.
    """
    keys = ["start_num", "end_num", "province"]
    bins = rules.select(*keys, F.explode(F.sequence(
        F.shiftright("start_num", bin_bits), F.shiftright("end_num", bin_bits))).alias("_bin"))
    ordered = Window.partitionBy("_bin").orderBy(*keys)
    repeat = F.lit(True)
    for k in keys:
        repeat = repeat & F.lag(k).over(ordered).eqNullSafe(F.col(k))
    unique = bins.withColumn("_repeat", F.coalesce(repeat, F.lit(False))).where(~F.col("_repeat"))
    if check_overlaps:
        earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
        overlap = F.coalesce(F.col("start_num") <= F.max("end_num").over(earlier), F.lit(False))
        guarded = F.when(overlap, F.raise_error(F.concat(
            F.lit("overlapping IP rules at start address "), F.col("start_num").cast("string"))))
        unique = unique.select("_bin", F.coalesce(guarded.cast("bigint"), F.col("start_num"))
                               .alias("start_num"), "end_num", "province")
    return unique.where(F.col("_bin") == F.shiftright("start_num", bin_bits)).select(*keys)


def parse_ip_rules_with_rejects(lines: DataFrame, id_col: str = "line_no", value_col: str = "value",
                                allow_overlaps: bool = False) -> Parsed:
    """Closed address ranges ``(start_num, end_num, province)`` and the bad lines.

    A line is valid with at least seven ``|`` fields, fields 2 and 3 unsigned
    32-bit numbers and start <= end. Exact repeats collapse to one rule. Unless
    ``allow_overlaps``, distinct rules sharing an address fail the job.
    """
    typed = _rule_fields(lines, value_col)
    valid = typed.where("_valid").select("start_num", "end_num", "province")
    rules = distinct_disjoint_rules(valid, check_overlaps=not allow_overlaps)
    rejects = typed.where(~F.col("_valid")).select(F.col(id_col).alias("line_no"),
                                                   F.col(value_col).alias("value"))
    return Parsed(rules, rejects)


def parse_ip_rules(lines: DataFrame, id_col: str = "line_no", value_col: str = "value",
                   allow_overlaps: bool = False) -> DataFrame:
    """The valid, distinct IP rules; see :func:`parse_ip_rules_with_rejects`."""
    return parse_ip_rules_with_rejects(lines, id_col, value_col, allow_overlaps).rows


# --- clicks ------------------------------------------------------------------

def subject_of(url: Column) -> Column:
    """First label of the URL's host: after ``://``, up to ``/ : ? #``, before ``.``."""
    host = F.regexp_extract(url, r"://([^/:?#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.substring_index(host, ".", 1))


def teacher_of(url: Column) -> Column:
    """Text after the last ``/``, unchanged; null when there is no slash."""
    return F.when(F.instr(url, "/") > 0, F.substring_index(url, "/", -1))


def parse_clicks(clicks: DataFrame, id_col: str = "click_id", url_col: str = "url") -> DataFrame:
    """``(click_id, subject, teacher)`` from course page URLs."""
    url = F.col(url_col)
    return clicks.select(F.col(id_col).alias("click_id"), subject_of(url).alias("subject"),
                         teacher_of(url).alias("teacher"))


def parse_click_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(subject, teacher)`` from a text file of URLs, one per line."""
    url = F.col(value_col)
    return lines.select(subject_of(url).alias("subject"), teacher_of(url).alias("teacher"))


# --- game log --------------------------------------------------------------

GAME_COLUMNS = ["line_id", "type", "time", "ip", "username", "job", "gender", "level", "money", "gold"]


NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def finite_double(text: Column) -> Column:
    """Decimal text as a finite double; ``NaN``, infinities, words and Java forms such as ``7d`` give null."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_game_log_with_rejects(lines: DataFrame, id_col: str = "line_id",
                                value_col: str = "value") -> Parsed:
    """Typed game events and the lines with fewer than nine ``|`` fields."""
    parts = split_fields(value_col, "|")
    staged = lines.select(F.col(id_col).alias("line_id"), F.col(value_col).alias("value"),
                          parts.alias("_f"))
    f = F.col("_f")
    rows = staged.where(F.size(f) >= 9).select(
        "line_id",
        field(f, 0).alias("type"),
        # Unpacked from a list of one, so that filters on the time use it instead of parsing it again.
        F.inline(F.array(F.struct(parse_game_time(field(f, 1)).alias("time")))),
        field(f, 2).alias("ip"),
        field(f, 3).alias("username"),
        field(f, 4).alias("job"),
        field(f, 5).alias("gender"),
        finite_double(field(f, 6)).alias("level"),
        field(f, 7).alias("money"),
        field(f, 8).alias("gold"),
    )
    rejects = staged.where(F.size(f) < 9).select("line_id", "value")
    return Parsed(rows, rejects)


def parse_game_log(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Typed game events; see :func:`parse_game_log_with_rejects`."""
    return parse_game_log_with_rejects(lines, id_col, value_col).rows


# --- orders ----------------------------------------------------------------

PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def price_of(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text (optional ``-``, digits, up to two decimals) as a decimal."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_orders_with_rejects(messages: DataFrame, value_col: str = "value",
                              id_cols: tuple[str, ...] = ("topic", "partition", "offset")) -> Parsed:
    """Typed orders ``(order_ms, ip, ip_num, category, product, price)`` and short messages.

    A message is ``order_ms ip category product price`` separated by single
    spaces; messages with fewer than five fields are rejected. ``order_ms`` is
    null unless it has 1 to 13 digits.
    """
    parts = split_fields(value_col, " ")
    staged = messages.select("*", parts.alias("_f"))
    f = F.col("_f")
    ip = field(f, 1)
    keep = [c for c in ("timestamp",) if c in messages.columns and c not in id_cols]
    order_ms = field(f, 0)
    rows = staged.where(F.size(f) >= 5).select(
        *id_cols, *keep,
        F.when(order_ms.rlike(r"^[0-9]{1,13}\z"), order_ms.cast("bigint")).alias("order_ms"),
        ip.alias("ip"),
        ipv4_to_number(ip).alias("ip_num"),
        field(f, 2).alias("category"),
        field(f, 3).alias("product"),
        price_of(field(f, 4)).alias("price"),
    )
    rejects = staged.where(F.size(f) < 5).select(*id_cols, value_col)
    return Parsed(rows, rejects)


def parse_orders(messages: DataFrame, value_col: str = "value",
                 id_cols: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Typed orders; see :func:`parse_orders_with_rejects`."""
    return parse_orders_with_rejects(messages, value_col, id_cols).rows
