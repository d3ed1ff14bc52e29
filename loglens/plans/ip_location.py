"""IP-location reports over a folder of tables.

Inputs are the raw ``access_lines`` (``line_id, value``) and ``ip_rules``
(``line_no, value``) tables. Each function takes ``(spark, data_dir)`` and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over those two tables (DuckDB dialect) and serve as test oracles.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import location
from loglens.operators.parsing import (parse_access_log, parse_access_log_times, parse_ip_rules,
                                       parse_ip_rules_with_rejects)
from loglens.session import materialize
from loglens.sources.files import read_table


def _rules(spark: SparkSession, data_dir: str, allow_overlaps: bool = False) -> DataFrame:
    return parse_ip_rules(read_table(spark, data_dir, "ip_rules"), allow_overlaps=allow_overlaps)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(read_table(spark, data_dir, "access_lines"))


def parse_access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address and its number for every access line."""
    return _log(spark, data_dir)


def parse_ip_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid, distinct, non-overlapping IP rules; bad lines go to a quarantine table."""
    parsed = parse_ip_rules_with_rejects(read_table(spark, data_dir, "ip_rules"))
    materialize(parsed.rejects, spark, "ip-rule-quarantine")
    return parsed.rows


def ip_rule_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule lines that fail validation (header, blank, short, non-numeric, reversed)."""
    return parse_ip_rules_with_rejects(read_table(spark, data_dir, "ip_rules")).rejects


def label_access_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line with the province of its address, or ``unknown``."""
    return location.label_by_region(_log(spark, data_dir), _rules(spark, data_dir))


def range_join_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (access line, rule) pair whose range holds the line's address."""
    return location.matched_pairs(_log(spark, data_dir), _rules(spark, data_dir, allow_overlaps=True))


def hits_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per province with an ``unknown`` bucket, most first."""
    return location.hits_by_region(_log(spark, data_dir), _rules(spark, data_dir))


def matched_hits_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per province over matched addresses only, most first."""
    return location.matched_hits_by_region(_log(spark, data_dir),
                                           _rules(spark, data_dir, allow_overlaps=True))


def hourly_hits_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour of the access time and province."""
    timed = parse_access_log_times(read_table(spark, data_dir, "access_lines"))
    return location.hourly_hits_by_region(timed, _rules(spark, data_dir))


def status_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per HTTP status and province, to see where errors come from."""
    return location.status_by_region(read_table(spark, data_dir, "access_lines"), _rules(spark, data_dir))


def web_visits(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits: runs of requests from one address without a pause of more than ``gap_seconds``."""
    timed = parse_access_log_times(read_table(spark, data_dir, "access_lines"))
    return location.visits(timed, _rules(spark, data_dir), gap_seconds)


def unlocated_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address ranges that the rules miss and that requests come from, most requests first."""
    return location.unlocated_ranges(_log(spark, data_dir), _rules(spark, data_dir)).orderBy(F.desc("requests"), "gap_start")


def distinct_ips_by_province_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per province."""
    return location.distinct_ips_by_region_approx(_log(spark, data_dir), _rules(spark, data_dir))


def sql_province_function(spark: SparkSession, data_dir: str, name: str = "province_of") -> DataFrame:
    """Requests per province counted in SQL through a registered lookup function."""
    from loglens.functions.sql_functions import register_region_function

    register_region_function(spark, _rules(spark, data_dir), name)
    view = f"access_log_{uuid.uuid4().hex[:8]}"
    _log(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT {name}(ip_num) AS province, COUNT(*) AS counts FROM {view} GROUP BY 1")


def players_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins and distinct players per province of the login address."""
    from loglens.operators.parsing import parse_game_log

    events = parse_game_log(read_table(spark, data_dir, "game_log"))
    return location.players_by_region(events, _rules(spark, data_dir))


# --- SQL oracles (DuckDB dialect) -------------------------------------------

# Address text to number, written once and substituted into the queries below.
IPV4_NUMBER_SQL = """CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
  AND TRY_CAST(split_part({ip}, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part({ip}, '.', 2) AS BIGINT) <= 255
  AND TRY_CAST(split_part({ip}, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part({ip}, '.', 4) AS BIGINT) <= 255
THEN TRY_CAST(split_part({ip}, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part({ip}, '.', 2) AS BIGINT) * 65536
   + TRY_CAST(split_part({ip}, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part({ip}, '.', 4) AS BIGINT) END"""

IP_RULES_SQL = """SELECT DISTINCT CAST(s AS BIGINT) AS start_num, CAST(e AS BIGINT) AS end_num, province
FROM (SELECT f[3] AS s, f[4] AS e, f[7] AS province, len(f) AS n
      FROM (SELECT string_split(value, '|') AS f FROM ip_rules))
WHERE n >= 7 AND regexp_full_match(s, '[0-9]+') AND regexp_full_match(e, '[0-9]+')
  AND length(ltrim(s, '0')) <= 10 AND length(ltrim(e, '0')) <= 10
  AND CAST(s AS BIGINT) <= 4294967295 AND CAST(e AS BIGINT) <= 4294967295
  AND CAST(s AS BIGINT) <= CAST(e AS BIGINT)"""

ACCESS_LOG_SQL = ("SELECT line_id, ip, " + IPV4_NUMBER_SQL.format(ip="ip") + " AS ip_num\n"
                  "FROM (SELECT line_id, string_split(value, '|')[2] AS ip FROM access_lines)")

LABEL_ACCESS_BY_PROVINCE_SQL = f"""WITH rules AS ({IP_RULES_SQL}), log AS ({ACCESS_LOG_SQL})
SELECT l.line_id, l.ip_num, COALESCE(r.province, 'unknown') AS province
FROM log l LEFT JOIN rules r ON l.ip_num BETWEEN r.start_num AND r.end_num"""

HITS_BY_PROVINCE_SQL = f"""SELECT province, COUNT(*) AS counts FROM ({LABEL_ACCESS_BY_PROVINCE_SQL})
GROUP BY province ORDER BY counts DESC"""

RANGE_JOIN_MATCHES_SQL = f"""WITH rules AS ({IP_RULES_SQL}), log AS ({ACCESS_LOG_SQL})
SELECT l.line_id, l.ip_num, r.start_num, r.end_num, r.province
FROM log l JOIN rules r ON l.ip_num BETWEEN r.start_num AND r.end_num"""

MATCHED_HITS_BY_PROVINCE_SQL = f"""SELECT province, COUNT(*) AS counts FROM ({RANGE_JOIN_MATCHES_SQL})
GROUP BY province ORDER BY counts DESC"""

SQL_PROVINCE_FUNCTION_SQL = f"""SELECT NULLIF(province, 'unknown') AS province, COUNT(*) AS counts
FROM ({LABEL_ACCESS_BY_PROVINCE_SQL}) GROUP BY 1"""

TIMED_LOG_SQL = f"""SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{{14}}') THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS t,
  {IPV4_NUMBER_SQL.format(ip='f[2]')} AS ip_num, f[7] AS status
FROM (SELECT string_split(value, '|') AS f FROM access_lines)"""

WEB_VISITS_SQL = f"""WITH rules AS ({IP_RULES_SQL}),
marked AS (SELECT t, ip_num, COALESCE(t > lag(t) OVER (PARTITION BY ip_num ORDER BY t) + INTERVAL 30 MINUTE, true) AS is_new
           FROM ({TIMED_LOG_SQL}) WHERE t IS NOT NULL AND ip_num IS NOT NULL),
numbered AS (SELECT t, ip_num, SUM(CAST(is_new AS INTEGER)) OVER (PARTITION BY ip_num ORDER BY t) AS visit FROM marked),
visits AS (SELECT ip_num, MIN(t) AS visit_start, MAX(t) AS visit_end, COUNT(*) AS requests FROM numbered GROUP BY ip_num, visit)
SELECT v.*, COALESCE(r.province, 'unknown') AS province
FROM visits v LEFT JOIN rules r ON v.ip_num BETWEEN r.start_num AND r.end_num"""

UNLOCATED_RANGES_SQL = f"""WITH rules AS ({IP_RULES_SQL}),
gaps AS (SELECT COALESCE(lag(end_num) OVER (ORDER BY start_num), -1) + 1 AS gap_start, start_num - 1 AS gap_end
         FROM (SELECT start_num, end_num FROM rules UNION ALL SELECT 4294967296, 4294967296))
SELECT gap_start, gap_end, COUNT(*) AS requests, COUNT(DISTINCT ip_num) AS addresses
FROM gaps JOIN ({ACCESS_LOG_SQL}) ON ip_num BETWEEN gap_start AND gap_end GROUP BY gap_start, gap_end"""
STATUS_BY_PROVINCE_SQL = f"""WITH rules AS ({IP_RULES_SQL}), log AS ({TIMED_LOG_SQL})
SELECT l.status, COALESCE(r.province, 'unknown') AS province, COUNT(*) AS counts
FROM log l LEFT JOIN rules r ON l.ip_num BETWEEN r.start_num AND r.end_num GROUP BY 1, 2"""

HOURLY_HITS_BY_PROVINCE_SQL = f"""WITH rules AS ({IP_RULES_SQL}), log AS ({TIMED_LOG_SQL})
SELECT date_trunc('hour', l.t) AS hour, COALESCE(r.province, 'unknown') AS province, COUNT(*) AS counts
FROM log l LEFT JOIN rules r ON l.ip_num BETWEEN r.start_num AND r.end_num
WHERE l.t IS NOT NULL
GROUP BY 1, 2"""

IP_RULE_REJECTS_SQL = """SELECT line_no, value FROM ip_rules WHERE NOT COALESCE((
  len(string_split(value, '|')) >= 7
  AND regexp_full_match(string_split(value, '|')[3], '[0-9]+')
  AND regexp_full_match(string_split(value, '|')[4], '[0-9]+')
  AND length(ltrim(string_split(value, '|')[3], '0')) <= 10
  AND length(ltrim(string_split(value, '|')[4], '0')) <= 10
  AND TRY_CAST(string_split(value, '|')[3] AS BIGINT) <= 4294967295
  AND TRY_CAST(string_split(value, '|')[4] AS BIGINT) <= 4294967295
  AND TRY_CAST(string_split(value, '|')[3] AS BIGINT) <= TRY_CAST(string_split(value, '|')[4] AS BIGINT)), false)"""

PARSE_ACCESS_LOG_SQL = ACCESS_LOG_SQL
PARSE_IP_RULES_SQL = IP_RULES_SQL

# Logins placed by the address they came from; the game-log parse is stated in loglens.plans.game.
PLAYERS_BY_PROVINCE_SQL_TEMPLATE = """WITH rules AS ({rules}),
logins AS (SELECT username, {ip_num} AS ip_num FROM ({events}) WHERE type = '2' AND time IS NOT NULL)
SELECT COALESCE(r.province, 'unknown') AS province, COUNT(*) AS logins, COUNT(DISTINCT l.username) AS players
FROM logins l LEFT JOIN rules r ON l.ip_num BETWEEN r.start_num AND r.end_num GROUP BY 1"""
