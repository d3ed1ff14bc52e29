"""Joins of point values to closed ranges ``[start, end]``.

Spark plans a bare ``between`` join as a nested-loop join. Both operators here
turn it into an equi-join: every range is exploded into the fixed-width bins
(``value >> bin_bits``) it touches, a point joins the ranges of its own bin, and
``between`` stays as a residual condition. A point lies in exactly one bin, so
no match is produced twice.

The exploded range table is broadcast only after its row count has been
measured (one small aggregate on the range side); above ``broadcast_rows`` the
join is shuffled on the bin instead, where adaptive execution splits bins made
hot by a single busy address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN_BITS = 16
DEFAULT_BROADCAST_ROWS = 4_000_000


def _bin_rows(ranges: DataFrame, start: str, end: str, bin_bits: int) -> int:
    """Number of (range, bin) rows the explode will produce."""
    span = F.shiftright(F.col(end), bin_bits) - F.shiftright(F.col(start), bin_bits) + 1
    total = ranges.where(F.col(start) <= F.col(end)).agg(F.sum(span)).first()[0]
    return int(total or 0)


def _binned(ranges: DataFrame, start: str, end: str, bin_bits: int) -> DataFrame:
    return ranges.where(F.col(start) <= F.col(end)).withColumn(
        "_bin", F.explode(F.sequence(F.shiftright(F.col(start), bin_bits),
                                     F.shiftright(F.col(end), bin_bits))))


def _join_binned(points: DataFrame, ranges: DataFrame, value: str, start: str, end: str,
                 how: str, bin_bits: int, broadcast_rows: int) -> DataFrame:
    bins = _binned(ranges, start, end, bin_bits)
    if _bin_rows(ranges, start, end, bin_bits) <= broadcast_rows:
        bins = F.broadcast(bins)
    # Match on a non-null stand-in (-1 lies below every range): with nothing
    # nullable in the condition, Catalyst infers no not-null filter on the point
    # side, so the expression computing ``value`` is not copied into one.
    keyed = points.withColumn("_pv", F.coalesce(F.col(value), F.lit(-1).cast("bigint")))
    keyed = keyed.withColumn("_pbin", F.shiftright("_pv", bin_bits))
    cond = (keyed["_pbin"] == bins["_bin"]) & keyed["_pv"].between(bins[start], bins[end])
    return keyed.join(bins, cond, how).drop("_pv", "_pbin", "_bin")


def range_lookup(points: DataFrame, ranges: DataFrame, value: str = "ip_num",
                 start: str = "start_num", end: str = "end_num", label: str = "province",
                 default: str | None = "unknown", bin_bits: int = DEFAULT_BIN_BITS,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Label every point with the range containing it, or ``default``.

    Exactly one output row per input row, provided the ranges are disjoint (as
    :func:`loglens.operators.parsing.parse_ip_rules` guarantees). Null values and
    misses get ``default``. Disjoint ranges explode to at most
    ``2**(32 - bin_bits)`` bins plus two per range, which bounds the broadcast.
    Works on a streaming ``points`` DataFrame against static ranges.
    """
    lookup = ranges.select(F.col(start), F.col(end), F.col(label).alias("_label"))
    joined = _join_binned(points, lookup, value, start, end, "left", bin_bits, broadcast_rows)
    labelled = joined.drop(start, end)
    filled = F.coalesce(F.col("_label"), F.lit(default)) if default is not None else F.col("_label")
    return labelled.withColumn(label, filled).drop("_label")


def range_join(points: DataFrame, ranges: DataFrame, value: str = "ip_num",
               start: str = "start_num", end: str = "end_num", bin_bits: int = DEFAULT_BIN_BITS,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner theta join on ``start <= value <= end``.

    Points without a containing range are dropped; a point inside several
    overlapping ranges gives one row per range. The output has the point's
    columns followed by the range's columns.
    """
    return _join_binned(points, ranges, value, start, end, "inner", bin_bits, broadcast_rows)


def range_lookup_at(points: DataFrame, versions: DataFrame, value: str, time: str, start: str = "start_num", end: str = "end_num",
                    valid_from: str = "valid_from", valid_to: str = "valid_to", label: str = "province", default: str = "unknown",
                    bin_bits: int = DEFAULT_BIN_BITS, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Label every point with the range that contained it at its ``time``, or ``default``.

    A version holds from ``valid_from`` on, before ``valid_to``; a null stands for no limit. Versions that hold
    at the same time are disjoint, so each point gives one row.
    """
    names = {start: "_start", end: "_end", valid_from: "_from", valid_to: "_to", label: "_label"}
    bins = _binned(versions.select(*[F.col(c).alias(n) for c, n in names.items()]), "_start", "_end", bin_bits)
    if _bin_rows(versions, start, end, bin_bits) <= broadcast_rows:
        bins = F.broadcast(bins)
    keyed = points.withColumn("_pv", F.coalesce(F.col(value), F.lit(-1).cast("bigint"))).withColumn("_pbin", F.shiftright("_pv", bin_bits))
    holds = (F.col("_from").isNull() | (F.col(time) >= F.col("_from"))) & (F.col("_to").isNull() | (F.col(time) < F.col("_to")))
    found = keyed.join(bins, (F.col("_pbin") == F.col("_bin")) & F.col("_pv").between(F.col("_start"), F.col("_end")) & holds, "left")
    return found.select(*points.columns, F.coalesce("_label", F.lit(default)).alias(label))
