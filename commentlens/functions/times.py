"""Timestamp parsing, calendar parts and ISO-8601 rendering.

Calendar parts are computed in the session time zone; the jobs set it to UTC
(see ``commentlens.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commentlens.functions.text import WHITE_SPACE

# Accepted form: date, 'T' or a space, time, optional 1-6 fraction digits,
# optional 'Z' or +HH:mm / -HH:mm.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
_EDGE_SPACE = "^[" + WHITE_SPACE + "]+|[" + WHITE_SPACE + "]+$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Parse ISO-8601 text to a timestamp; anything else gives null.

    A value without a zone is UTC.  Text is checked against the accepted form
    first, so lenient casts ('2026-01-03' alone, nine fraction digits) are
    refused, and impossible dates give null rather than an error.
    """
    s = F.regexp_replace(_as_col(c), _EDGE_SPACE, "")
    iso = F.overlay(s, F.lit("T"), 11, 1)
    zoned = F.when(s.rlike(_ZONE_SUFFIX), iso).otherwise(F.concat(iso, F.lit("Z")))
    return F.when(s.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def comment_date(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_as_col(ts))


def is_weekend(ts) -> Column:
    """Saturday or Sunday; a null time is not a weekend."""
    return F.coalesce(F.dayofweek(_as_col(ts)).isin(1, 7), F.lit(False))


def calendar_parts(ts) -> dict[str, Column]:
    """Hour, weekday (1 = Sunday), weekend flag, month, calendar year, ISO week."""
    ts = _as_col(ts)
    return {
        "hour": F.hour(ts).cast("int"),
        "day_of_week": F.dayofweek(ts).cast("int"),
        "is_weekend": is_weekend(ts),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "week_of_year": F.weekofyear(ts).cast("int"),
    }


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(_as_col(ts))


def format_iso_utc(ts) -> Column:
    """UTC time as yyyy-MM-ddTHH:mm:ss, six fraction digits only when not zero, then Z."""
    ts = _as_col(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z"))


# Equivalent SQL (DuckDB) of the timestamp rules: text gated by the accepted
# form, then cast as an instant, 'Z' assumed when no zone is given.
def sql_parse_timestamp(expr: str) -> str:
    """DuckDB expression parsing ``expr`` by the rules of ``parse_timestamp``, as a UTC TIMESTAMP."""
    white = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
    s = f"regexp_replace({expr}, '^[{white}]+|[{white}]+$', '', 'g')"
    iso = f"(substr({s}, 1, 10) || 'T' || substr({s}, 12))"
    zoned = f"(CASE WHEN regexp_matches({s}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {iso} ELSE {iso} || 'Z' END)"
    pattern = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
    return (f"(CASE WHEN regexp_full_match({s}, '{pattern}') "
            f"THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END)")


PARSE_TIMESTAMPS_SQL = f"""
SELECT comment_id, published_at, fetched_at,
       {sql_parse_timestamp('published_at')} AS published_ts,
       {sql_parse_timestamp('fetched_at')} AS fetched_ts
FROM bronze_comments
"""

FORMAT_FETCHED_AT_SQL = """
SELECT video_id, page, timezone('UTC', fetched_at) AS fetched_at,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(fetched_at) % 1000000 <> 0
               THEN '.' || lpad(CAST(epoch_us(fetched_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       || 'Z' AS fetched_text
FROM thread_pages
"""
