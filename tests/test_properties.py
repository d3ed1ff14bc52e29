"""Generated inputs checked against plain-Python statements of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions import ipv4_to_number, split_words

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_tokens(line: str) -> list[str]:
    trimmed = line.rstrip(" ")
    if trimmed == "" and line != "":
        return []
    return trimmed.split(" ")


def python_ipv4(text):
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or not all(p.isascii() and p.isdigit() and 1 <= len(p) <= 3 for p in parts):
        return None
    values = [int(p) for p in parts]
    if any(v > 255 for v in values):
        return None
    return (values[0] << 24) + (values[1] << 16) + (values[2] << 8) + values[3]


line_text = st.text(alphabet=st.sampled_from(list("ab ,\t.é字 ")), max_size=12)
ip_text = st.one_of(
    st.none(),
    st.builds(lambda a, b, c, d: f"{a}.{b}.{c}.{d}", *[st.integers(0, 300)] * 4),
    st.text(alphabet=st.sampled_from(list("0123456789.a:-")), max_size=16),
)


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=20))
def test_tokens_match_the_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = [r.w for r in df.select("i", split_words("v").alias("w")).orderBy("i").collect()]
    assert got == [python_tokens(v) for v in lines]


@SETTINGS
@given(st.lists(ip_text, min_size=1, max_size=30))
def test_ipv4_numbers_match_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.n for r in df.select("i", ipv4_to_number(F.col("v")).alias("n")).orderBy("i").collect()]
    assert got == [python_ipv4(v) for v in values]
