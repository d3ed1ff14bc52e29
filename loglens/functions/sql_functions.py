"""Functions registered in the session's SQL catalog.

* :func:`register_region_function` - ``name(bigint) -> string``: the province of
  the IP rule holding an address, as a SQL function over a view of the rules.
* :func:`register_geometric_mean` - ``gm(double) -> double`` as a SQL aggregate.
  Spark SQL functions cannot hold aggregates, so this is a grouped-aggregate
  pandas function: each group's values reach one task. For large or skewed
  groups use :func:`loglens.operators.relational.geometric_mean`, which is built
  from partial aggregates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BIN_BITS = 16


def register_region_function(spark: SparkSession, rules: DataFrame, name: str = "province_of") -> None:
    """Register ``name(ip_num)`` returning the containing rule's province or null.

    ``rules`` must be disjoint closed ranges ``(start_num, end_num, province)``
    (as parsed by :func:`loglens.operators.parsing.parse_ip_rules`). A view holds the
    rules of each block of 2^16 addresses as one list; Spark turns a call into a
    join with that view, so any number of rules and rows will do.
    """
    block = F.explode(F.sequence(F.shiftright("start_num", BIN_BITS), F.shiftright("end_num", BIN_BITS))).alias("block")
    (rules.select(block, F.struct("start_num", "end_num", "province").alias("rule"))
     .groupBy("block").agg(F.collect_list("rule").alias("rules")).createOrReplaceTempView(f"{name}_blocks"))
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_pick(
        rules ARRAY<STRUCT<start_num: BIGINT, end_num: BIGINT, province: STRING>>, x BIGINT) RETURNS STRING
        RETURN get(filter(rules, r -> x BETWEEN r.start_num AND r.end_num), 0).province""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(x BIGINT) RETURNS STRING
        RETURN {name}_pick((SELECT any_value(b.rules) FROM {name}_blocks b WHERE b.block = shiftright({name}.x, {BIN_BITS})), {name}.x)""")


def geometric_mean_of(values: pd.Series) -> float | None:
    """Geometric mean of the non-null values with the sign and zero rules.

    Any zero gives 0; otherwise the mean of logarithms of absolute values,
    positive when an even number of values are negative. An odd number of
    negatives, or no values, gives None.
    """
    x = values.dropna().to_numpy(dtype=np.float64)
    if len(x) == 0:
        return None
    if np.any(x == 0.0):
        return 0.0
    if int(np.sum(x < 0)) % 2 == 1:
        return None
    return float(math.exp(float(np.mean(np.log(np.abs(x))))))


def register_geometric_mean(spark: SparkSession, name: str = "gm"):
    """Register ``name(double)`` as a SQL aggregate computing the geometric mean."""

    @pandas_udf("double")
    def gm(values: pd.Series) -> float:
        return geometric_mean_of(values)

    spark.udf.register(name, gm)
    return gm
