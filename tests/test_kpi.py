import datetime as dt

import pytest

from loglens.operators import events
from loglens.operators.parsing import parse_game_log

LOG = """1|2016年02月01日,星期一,00:00:00|1.0.1.0|ann|mage|f|1|0|0
1|2016年02月01日,星期一,09:00:00|1.0.1.0|ann|mage|f|1|0|0
1|2016年02月01日,星期一,23:59:59|1.0.1.1|bo|monk|m|1|0|0
1|2016年02月02日,星期二,00:00:00|1.0.1.2|cy|mage|m|1|0|0
2|2016年02月02日,星期二,08:00:00|1.0.1.0|ann|mage|f|1|0|0
2|2016年02月02日,星期二,09:00:00|1.0.1.0|ann|mage|f|1|0|0
2|2016年02月02日,星期二,10:00:00|1.0.1.2|cy|mage|m|1|0|0
2|2016年02月03日,星期三,00:00:00|1.0.1.1|bo|monk|m|1|0|0
4|2016年02月03日,星期三,12:00:00|1.0.1.0|ann|mage|f|7|0|0
4|2016年02月04日,星期四,00:00:00|1.0.1.1|bo|monk|m|9|0|0""".split("\n")


@pytest.fixture(scope="module")
def ev(spark):
    lines = spark.createDataFrame([(i + 1, v) for i, v in enumerate(LOG)], "line_id bigint, value string")
    return parse_game_log(lines).cache()


def test_filters(ev):
    assert events.filter_by_time(ev, "2016-02-02 00:00:00", "2016-02-03 00:00:00").count() == 4
    assert events.filter_by_type(ev, "2").count() == 4
    assert events.filter_by_types(ev, ["1", "4"]).count() == 6
    assert events.filter_by_types(ev, []).count() == 0
    assert events.filter_by_type_and_time(ev, "1", "2016-02-01 00:00:00", "2016-02-02 00:00:00").count() == 3
    assert events.filter_by_day_offset(ev, "2016-02-02 00:00:00", -1, 1).count() == 7
