"""Every report agrees with the SQL statement of its result, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from loglens.plans import clicks, game, ip_location, orders, people, streams, text


def statements():
    for module in (clicks, game, ip_location, orders, people, streams, text):
        for constant in sorted(vars(module)):
            name = constant.removesuffix("_SQL").lower()
            for report in (vars(module).get(f"{name}_table"), vars(module).get(name)):
                if constant.endswith("_SQL") and getattr(report, "__module__", None) == module.__name__:
                    yield pytest.param(report, getattr(module, constant), id=f"{module.__name__.split('.')[-1]}.{name}")


@pytest.fixture(scope="module")
def tables(data_dir):
    connection = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        connection.sql(f"CREATE VIEW {os.path.basename(path).removesuffix('.parquet')} AS SELECT * FROM read_parquet('{path}')")
    return connection


def plain(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return [plain(v) for v in value]
    return value


@pytest.mark.parametrize("report,sql", list(statements()))
def test_report_equals_its_statement(spark, data_dir, tables, report, sql):
    found, wanted = report(spark, data_dir), tables.sql(sql)
    assert found.columns == wanted.columns
    assert sorted((plain(r) for r in found.collect()), key=repr) == sorted((plain(r) for r in wanted.fetchall()), key=repr)
