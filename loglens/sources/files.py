"""File readers: text lines, delimited text, CSV, JSON, Parquet, inline records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.functions import field, split_fields


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """One row ``value`` per line of every text file under ``path``.

    Lines are kept byte-exact apart from their line feed: leading and trailing
    spaces, tabs and empty lines stay. Large files are split across tasks.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.text(paths)


def parse_delimited(lines: DataFrame, sep: str, schema: StructType | str,
                    value_col: str = "value", strict: bool = False) -> DataFrame:
    """Split each line on the literal ``sep`` and fill ``schema`` by position.

    Field k fills column k; no quoting, no header. Number fields that are empty
    or not numbers, and missing fields, become null. String fields keep their
    text exactly. With ``strict`` a bad number fails the job instead.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    parts = split_fields(value_col, sep)
    cols = []
    for i, f in enumerate(struct.fields):
        raw = field(parts, i)
        if f.dataType.typeName() == "string":
            cols.append(raw.alias(f.name))
        elif strict:
            cols.append(raw.cast(f.dataType).alias(f.name))
        else:
            cols.append(raw.try_cast(f.dataType).alias(f.name))
    return lines.select(*cols)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str,
                   strict: bool = False) -> DataFrame:
    """Read delimited text files into a typed table; see :func:`parse_delimited`."""
    return parse_delimited(read_lines(spark, path), sep, schema, strict=strict)


def read_csv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read headerless CSV with every field as a string, named by position.

    Standard quoting applies, a quote inside a field being doubled; empty unquoted fields read as null and spaces
    inside fields are kept.
    """
    df = (spark.read.option("header", "false").option("inferSchema", "false")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("multiLine", "false").option("escape", '"').csv(path))
    return df.toDF(*names)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines; without ``schema`` the types are inferred from the data.

    Inference costs one extra pass over the input; production jobs should pass
    the schema.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema; filters and projections push down."""
    return spark.read.parquet(path)


def from_records(spark: SparkSession, records: Iterable, schema: StructType | str,
                 sep: str | None = None) -> DataFrame:
    """A small table from inline records.

    Records are tuples, or strings split at the first ``sep`` into as many
    fields as the schema has (the last field keeps any further separators).
    Meant for small dimension tables written in code.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    rows = []
    for rec in records:
        if sep is not None and isinstance(rec, str):
            rows.append(tuple(rec.split(sep, len(struct.fields) - 1)))
        else:
            rows.append(tuple(rec))
    return spark.createDataFrame(rows, struct)


def number_range(spark: SparkSession, start: int, end: int, step: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """Longs ``id`` from ``start`` up to ``end``, exclusive."""
    return spark.range(start, end, step, partitions)


def lines_with_source(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with the file each came from, as ``(file, value)``."""
    return read_lines(spark, path).select(F.input_file_name().alias("file"), "value")
