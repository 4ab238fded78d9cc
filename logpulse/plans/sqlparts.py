"""Shared pieces of the reference SQL that states, for DuckDB over the same
tables, what each query returns.  Tests run the SQL and compare.

DuckDB's regular expressions (RE2) do not count a vertical tab as ``\\s``,
so whitespace is spelled out as the class Java uses.
"""

WS = r"[ \t\n\x0B\f\r]"
NWS = r"[^ \t\n\x0B\f\r]"

LINE_RE = (
    rf"^({NWS}+) ({NWS}+) ({NWS}+) \[([\w:/]+)({WS})([+\-]\d{{4}})\] "
    rf'"({NWS}+) ({NWS}+) ({NWS}+)" (\d{{3}}) (\d+)'
)

SUFFIX_RE = LINE_RE + r' "([^"]*)" "([^"]*)"'

TIME_RE = rf"^\d{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}}{WS}"

_GROUPS = "['host', 'ident', 'auth_user', 'dt', 'ws', 'tz', 'method', 'path', 'protocol', 'status', 'bytes']"


def parse_sql(source: str, line: str) -> str:
    """SELECT over ``source`` adding is_valid and the ten parsed fields of column ``line``."""
    return f"""
SELECT p.* EXCLUDE (g, is_valid),
  CASE WHEN is_valid THEN g.host END AS host,
  CASE WHEN is_valid THEN g.ident END AS ident,
  CASE WHEN is_valid THEN g.auth_user END AS auth_user,
  CASE WHEN is_valid THEN g.dt || g.ws || g.tz END AS time_text,
  CASE WHEN is_valid THEN g.tz END AS tz,
  CASE WHEN is_valid THEN g.method END AS method,
  CASE WHEN is_valid THEN g.path END AS path,
  CASE WHEN is_valid THEN g.protocol END AS protocol,
  CASE WHEN is_valid THEN TRY_CAST(g.status AS INTEGER) END AS status,
  CASE WHEN is_valid THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes,
  is_valid
FROM (
  SELECT q.*, coalesce(regexp_matches({line}, '{LINE_RE}') AND TRY_CAST(g.bytes AS BIGINT) IS NOT NULL,
                       false) AS is_valid
  FROM (SELECT s.*, regexp_extract({line}, '{LINE_RE}', {_GROUPS}) AS g FROM {source} s) q
) p"""


# Distinct records of the raw access-log topic, parsed.
RECORDS_CTE = f"""
rec AS (SELECT DISTINCT * FROM raw_log_records WHERE lower(topic) = 'raw_access_logs'),
req AS ({parse_sql('rec', 'value')}),
valid AS (SELECT * FROM req WHERE is_valid)"""


def log_time_sql(time_text: str = "time_text", tz: str = "tz") -> str:
    """UTC log time (TIMESTAMPTZ) of a time text and offset, or NULL."""
    return f"""(CASE WHEN regexp_matches({time_text}, '{TIME_RE}')
        AND CAST(substr({tz}, 4, 2) AS INTEGER) <= 59
   THEN timezone('UTC', try_strptime(substr({time_text}, 1, 20), '%d/%b/%Y:%H:%M:%S')
        - to_seconds((CASE WHEN substr({tz}, 1, 1) = '-' THEN -1 ELSE 1 END)
          * (CAST(substr({tz}, 2, 2) AS BIGINT) * 3600 + CAST(substr({tz}, 4, 2) AS BIGINT) * 60))) END)"""


# Valid records with a log time.
TIMED_CTE = RECORDS_CTE + f""",
timed AS (SELECT *, {log_time_sql()} AS log_time FROM valid),
timed_ok AS (SELECT * FROM timed WHERE log_time IS NOT NULL)"""


def lower_ascii(col: str) -> str:
    return f"translate({col}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def upper_ascii(col: str) -> str:
    return f"translate({col}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def utc_trunc(unit: str, col: str) -> str:
    """Truncate a TIMESTAMPTZ to a UTC-aligned unit, whatever the session time zone."""
    return f"timezone('UTC', date_trunc('{unit}', timezone('UTC', {col})))"


def utc_date(col: str) -> str:
    """UTC calendar date of a TIMESTAMPTZ."""
    return f"CAST(timezone('UTC', {col}) AS DATE)"
