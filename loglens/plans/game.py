"""Game server reports over the ``game_log`` table (``line_id, value``).

Event codes: ``1`` register, ``2`` login, ``3`` logout, ``4`` upgrade. Days are
calendar days of the wall-clock log time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import events as ev
from loglens.operators import kpi
from loglens.operators.parsing import parse_game_log, parse_game_log_with_rejects
from loglens.plans import ip_location as _ip_sql
from loglens.plans.jobs import load_game_log, publish_report
from loglens.session import fresh_dir, materialize
from loglens.sources.files import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_game_log(read_table(spark, data_dir, "game_log"))


def parse_game_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed game events; lines with fewer than nine fields go to a quarantine table."""
    parsed = parse_game_log_with_rejects(read_table(spark, data_dir, "game_log"))
    materialize(parsed.rejects, spark, "game-log-quarantine")
    return parsed.rows


def game_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game log lines with fewer than nine fields, kept with their ``line_id``."""
    return parse_game_log_with_rejects(read_table(spark, data_dir, "game_log")).rejects


def filter_events_by_time(spark: SparkSession, data_dir: str, start: str = "2024-02-02 00:00:00",
                          end: str = "2024-02-03 00:00:00") -> DataFrame:
    """Events in ``[start, end)``."""
    return ev.filter_by_time(_events(spark, data_dir), start, end)


def filter_events_by_type(spark: SparkSession, data_dir: str, code: str = ev.LOGIN) -> DataFrame:
    """Events of one type code."""
    return ev.filter_by_type(_events(spark, data_dir), code)


def filter_events_by_types(spark: SparkSession, data_dir: str,
                           codes: tuple[str, ...] = (ev.REGISTER, ev.UPGRADE)) -> DataFrame:
    """Events of any listed type code."""
    return ev.filter_by_types(_events(spark, data_dir), codes)


def filter_events_by_type_and_time(spark: SparkSession, data_dir: str, code: str = ev.REGISTER,
                                   start: str = "2024-02-01 00:00:00",
                                   end: str = "2024-02-02 00:00:00") -> DataFrame:
    """Events of one type in ``[start, end)``."""
    return ev.filter_by_type_and_time(_events(spark, data_dir), code, start, end)


def filter_events_by_day_offset(spark: SparkSession, data_dir: str, anchor: str = "2024-02-02 00:00:00",
                                from_days: int = -1, to_days: int = 2) -> DataFrame:
    """Events in a span of calendar days around ``anchor``."""
    return ev.filter_by_day_offset(_events(spark, data_dir), anchor, from_days, to_days)


def new_users(spark: SparkSession, data_dir: str, day: str | None = "2024-02-03") -> DataFrame:
    """Registration rows on ``day``."""
    return kpi.new_users(_events(spark, data_dir), day)


def active_users(spark: SparkSession, data_dir: str, day: str = "2024-02-03") -> DataFrame:
    """Distinct users with a login on ``day``."""
    return kpi.active_users(_events(spark, data_dir), day)


def retained_users(spark: SparkSession, data_dir: str, login_day: str = "2024-02-03") -> DataFrame:
    """Registration rows whose user logged in on ``login_day``."""
    return kpi.retained_users(_events(spark, data_dir), login_day)


def next_day_retention(spark: SparkSession, data_dir: str, day: str = "2024-02-03") -> DataFrame:
    """Share of the previous day's registrations whose user logged in on ``day``."""
    return kpi.next_day_retention(_events(spark, data_dir), day)


def next_day_retention_series(spark: SparkSession, data_dir: str, first_day: str = "2024-02-02",
                              last_day: str = "2024-02-29") -> DataFrame:
    """Next-day retention for every day of the range."""
    return kpi.next_day_retention_series(_events(spark, data_dir), first_day, last_day)


def daily_new_users_series(spark: SparkSession, data_dir: str, first_day: str = "2024-02-01",
                           last_day: str = "2024-02-29") -> DataFrame:
    """Registrations for every day of the range."""
    return kpi.daily_new_users_series(_events(spark, data_dir), first_day, last_day)


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every player's sessions, from login to logout."""
    return kpi.session_lengths(_events(spark, data_dir))


def game_daily_report(spark: SparkSession, data_dir: str, table_path: str | None = None, first_day: str = "2024-02-01",
                      last_day: str = "2024-02-29") -> DataFrame:
    """New and active players, time played and retention for every day, written as a table and read back."""
    return publish_report(kpi.daily_game_report(_events(spark, data_dir), first_day, last_day), table_path or fresh_dir(spark, "game-report"))


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's latest state, with the dates of registration and last login."""
    return kpi.player_profiles(_events(spark, data_dir))


def average_max_level(spark: SparkSession, data_dir: str, start: str = "2024-02-01 00:00:00",
                      days: int = 3) -> DataFrame:
    """Mean of users' highest register/upgrade level over ``days`` days from ``start``."""
    return kpi.average_max_level(_events(spark, data_dir), start, days)


def average_max_level_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of users' highest level per job over the whole log."""
    return kpi.average_max_level_by_job(_events(spark, data_dir))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct logged-in users per day."""
    return kpi.daily_active_users_approx(_events(spark, data_dir))


def distinct_players_by_span(spark: SparkSession, data_dir: str, from_day: str = "2024-02-01", to_day: str = "2024-02-29") -> DataFrame:
    """Estimated distinct players of every span of days; the log is read once, to store one sketch per day."""
    daily = materialize(kpi.daily_login_sketches(_events(spark, data_dir)), spark, "daily-players")
    return kpi.distinct_players_by_span(daily, from_day, to_day)


def player_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration day, how many players log in and then upgrade within a week."""
    return kpi.player_funnel(_events(spark, data_dir))


# --- SQL oracles (DuckDB dialect) -------------------------------------------

_TIME_RE = "([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"

PARSE_GAME_LOG_SQL = f"""SELECT line_id, f[1] AS type,
  CASE WHEN regexp_full_match(f[2], '{_TIME_RE}') THEN try_strptime(
    regexp_extract(f[2], '{_TIME_RE}', 1) || '-' || lpad(regexp_extract(f[2], '{_TIME_RE}', 2), 2, '0') || '-'
    || lpad(regexp_extract(f[2], '{_TIME_RE}', 3), 2, '0') || ' ' || lpad(regexp_extract(f[2], '{_TIME_RE}', 4), 2, '0')
    || ':' || lpad(regexp_extract(f[2], '{_TIME_RE}', 5), 2, '0') || ':'
    || lpad(regexp_extract(f[2], '{_TIME_RE}', 6), 2, '0'), '%Y-%m-%d %H:%M:%S') END AS time,
  f[3] AS ip, f[4] AS username, f[5] AS job, f[6] AS gender,
  CASE WHEN isfinite(TRY_CAST(f[7] AS DOUBLE)) THEN TRY_CAST(f[7] AS DOUBLE) END AS level,
  f[8] AS money, f[9] AS gold
FROM (SELECT line_id, string_split(value, '|') AS f FROM game_log) WHERE len(f) >= 9"""

_EV = f"({PARSE_GAME_LOG_SQL})"

FILTER_EVENTS_BY_TIME_SQL = (f"SELECT * FROM {_EV} WHERE time >= TIMESTAMP '2024-02-02 00:00:00'"
                             " AND time < TIMESTAMP '2024-02-03 00:00:00'")
FILTER_EVENTS_BY_TYPE_SQL = f"SELECT * FROM {_EV} WHERE type = '2'"
FILTER_EVENTS_BY_TYPES_SQL = f"SELECT * FROM {_EV} WHERE type IN ('1', '4')"
FILTER_EVENTS_BY_TYPE_AND_TIME_SQL = (f"SELECT * FROM {_EV} WHERE type = '1' AND time >= TIMESTAMP "
                                      "'2024-02-01 00:00:00' AND time < TIMESTAMP '2024-02-02 00:00:00'")
FILTER_EVENTS_BY_DAY_OFFSET_SQL = (f"SELECT * FROM {_EV} WHERE time >= TIMESTAMP '2024-02-01 00:00:00'"
                                   " AND time < TIMESTAMP '2024-02-04 00:00:00'")
NEW_USERS_SQL = (f"SELECT COUNT(*) AS dnu FROM {_EV} WHERE type = '1' AND time >= TIMESTAMP "
                 "'2024-02-03 00:00:00' AND time < TIMESTAMP '2024-02-04 00:00:00'")
ACTIVE_USERS_SQL = (f"SELECT DISTINCT username FROM {_EV} WHERE type = '2' AND username IS NOT NULL AND time >= "
                    "TIMESTAMP '2024-02-03 00:00:00' AND time < TIMESTAMP '2024-02-04 00:00:00'")
RETAINED_USERS_SQL = (f"SELECT COUNT(*) AS retained FROM {_EV} WHERE type = '1' AND username IN "
                      f"({ACTIVE_USERS_SQL})")
NEXT_DAY_RETENTION_SQL = f"""WITH ev AS {_EV},
cohort AS (SELECT username FROM ev WHERE type = '1' AND time >= TIMESTAMP '2024-02-02 00:00:00'
           AND time < TIMESTAMP '2024-02-03 00:00:00'),
back AS ({ACTIVE_USERS_SQL})
SELECT COUNT(*) AS registered, COUNT(b.username) AS retained,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE COUNT(b.username) / COUNT(*) END AS rate
FROM cohort c LEFT JOIN back b ON c.username = b.username"""
DAILY_NEW_USERS_SERIES_SQL = f"""WITH ev AS {_EV},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-02-01', DATE '2024-03-01', INTERVAL 1 DAY) t(d))
SELECT days.day, COUNT(ev.line_id) AS dnu FROM days
LEFT JOIN ev ON ev.type = '1' AND CAST(ev.time AS DATE) = days.day GROUP BY days.day"""
NEXT_DAY_RETENTION_SERIES_SQL = f"""WITH ev AS {_EV},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-02-02', DATE '2024-03-01', INTERVAL 1 DAY) t(d)),
cohort AS (SELECT username, CAST(time AS DATE) + 1 AS day FROM ev WHERE type = '1' AND time IS NOT NULL),
logins AS (SELECT DISTINCT username, CAST(time AS DATE) AS day FROM ev WHERE type = '2' AND time IS NOT NULL),
per AS (SELECT c.day, COUNT(*) AS registered, COUNT(l.username) AS retained
        FROM cohort c LEFT JOIN logins l ON c.username = l.username AND c.day = l.day GROUP BY c.day)
SELECT days.day, COALESCE(registered, 0) AS registered, COALESCE(retained, 0) AS retained,
       CASE WHEN COALESCE(registered, 0) = 0 THEN NULL ELSE retained / registered END AS rate
FROM days LEFT JOIN per ON days.day = per.day"""
SESSION_LENGTHS_SQL = f"""WITH marks AS (SELECT DISTINCT username, type, time FROM {_EV} WHERE type IN ('2', '3') AND time IS NOT NULL),
logins AS (SELECT username, time AS login_time, lead(time) OVER (PARTITION BY username ORDER BY time) AS next_login
           FROM marks WHERE type = '2'),
sessions AS (SELECT l.username, l.login_time, MIN(o.time) AS logout_time FROM logins l
             LEFT JOIN (SELECT * FROM marks WHERE type = '3') o ON o.username = l.username AND o.time > l.login_time
               AND (l.next_login IS NULL OR o.time <= l.next_login) GROUP BY l.username, l.login_time)
SELECT username, login_time, logout_time, date_diff('second', login_time, logout_time) AS seconds,
  COUNT(*) FILTER (WHERE logout_time IS NULL) OVER (PARTITION BY username) AS open_sessions FROM sessions"""
GAME_DAILY_REPORT_SQL = f"""WITH ev AS {_EV},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-02-01', DATE '2024-03-01', INTERVAL 1 DAY) t(d)),
registered AS (SELECT username, CAST(time AS DATE) AS day FROM ev WHERE type = '1' AND time IS NOT NULL),
logins AS (SELECT DISTINCT username, CAST(time AS DATE) AS day FROM ev WHERE type = '2' AND time IS NOT NULL),
returned AS (SELECT r.day, l.day - r.day AS after, COUNT(*) AS n FROM registered r JOIN logins l ON l.username = r.username GROUP BY ALL)
SELECT day, (SELECT COUNT(*) FROM registered r WHERE r.day = d.day) AS new_users, (SELECT COUNT(*) FROM logins l WHERE l.day = d.day) AS active_users,
  CAST(COALESCE((SELECT SUM(seconds) FROM ({SESSION_LENGTHS_SQL}) s WHERE CAST(login_time AS DATE) = d.day), 0) AS BIGINT) AS play_seconds,
  CASE WHEN day <= DATE '2024-02-28' THEN COALESCE((SELECT SUM(n) FROM returned r WHERE r.day = d.day AND after = 1), 0) END AS retained_1,
  CASE WHEN day <= DATE '2024-02-26' THEN COALESCE((SELECT SUM(n) FROM returned r WHERE r.day = d.day AND after = 3), 0) END AS retained_3,
  CASE WHEN day <= DATE '2024-02-22' THEN COALESCE((SELECT SUM(n) FROM returned r WHERE r.day = d.day AND after = 7), 0) END AS retained_7
FROM days d"""
PLAYER_PROFILES_SQL = f"""SELECT username, registered_at, last_login, time AS last_seen, job, gender, level, money, gold
FROM (SELECT *, MIN(CASE WHEN type = '1' THEN time END) OVER player AS registered_at,
        MAX(CASE WHEN type = '2' THEN time END) OVER player AS last_login,
        row_number() OVER (PARTITION BY username ORDER BY time DESC, line_id DESC) AS n
      FROM {_EV} WHERE time IS NOT NULL WINDOW player AS (PARTITION BY username)) WHERE n = 1"""
PLAYER_FUNNEL_SQL = f"""WITH ev AS {_EV},
players AS (SELECT username, MIN(time) AS r FROM ev WHERE type = '1' AND time IS NOT NULL AND username IS NOT NULL GROUP BY username),
steps AS (SELECT *, EXISTS (SELECT 1 FROM ev l WHERE l.username = p.username AND l.type = '2' AND l.time BETWEEN r AND r + INTERVAL 7 DAY) AS l,
  EXISTS (SELECT 1 FROM ev l JOIN ev u ON u.username = l.username WHERE l.username = p.username AND l.type = '2' AND u.type = '4'
          AND l.time BETWEEN r AND r + INTERVAL 7 DAY AND u.time BETWEEN l.time AND r + INTERVAL 7 DAY) AS u FROM players p)
SELECT CAST(r AS DATE) AS day, COUNT(*) AS registered, COUNT(*) FILTER (WHERE l) AS logged_in, COUNT(*) FILTER (WHERE u) AS upgraded
FROM steps GROUP BY 1"""
AVERAGE_MAX_LEVEL_SQL = f"""SELECT AVG(m) AS avg_max_level FROM (
  SELECT username, MAX(level) AS m FROM {_EV} WHERE type IN ('1', '4')
  AND time >= TIMESTAMP '2024-02-01 00:00:00' AND time < TIMESTAMP '2024-02-04 00:00:00' GROUP BY username)"""
AVERAGE_MAX_LEVEL_BY_JOB_SQL = f"""SELECT job, AVG(m) AS avg_max_level, COUNT(*) AS users FROM (
  SELECT job, username, MAX(level) AS m FROM {_EV} WHERE type IN ('1', '4') AND job IS NOT NULL
  GROUP BY job, username) WHERE m IS NOT NULL GROUP BY job"""


def game_log_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw game log into Parquet partitioned by day; returns the table read back."""
    out = out_dir or fresh_dir(spark, "game-log")
    return load_game_log(read_table(spark, data_dir, "game_log"), f"{out}/events", f"{out}/quarantine")


GAME_LOG_TO_PARQUET_SQL = f"SELECT *, CAST(time AS DATE) AS day FROM {_EV}"
GAME_LOG_REJECTS_SQL = "SELECT line_id, value FROM game_log WHERE len(string_split(value, '|')) < 9"

PLAYERS_BY_PROVINCE_SQL = _ip_sql.PLAYERS_BY_PROVINCE_SQL_TEMPLATE.format(
    rules=_ip_sql.IP_RULES_SQL, ip_num=_ip_sql.IPV4_NUMBER_SQL.format(ip="ip"), events=PARSE_GAME_LOG_SQL)
