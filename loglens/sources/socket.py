"""Text lines received over a TCP socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream with one ``value`` row per line received from ``host:port``.

    The socket source keeps no position: lines sent before the query starts or
    while it restarts are lost, so use it for watching, not for exact counts.
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
