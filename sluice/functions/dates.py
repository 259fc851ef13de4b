"""Date spellings: parsing with exact field widths, and rendering.

Formats use Spark datetime patterns.  Each parse is guarded by a regex of the
format's exact shape, because Spark's ``yyyy`` accepts more than four digits,
and by ``try_to_date``, which rejects impossible dates such as 2024-02-30.
Month names are English, as Spark formats with the US locale.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five spellings the payment feed and cleaners accept, in priority order.
STANDARD_DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy", "MMMM dd, yyyy", "yyyyMMdd"]
# Six more spellings seen in event schedules, tried after the standard ones.
EXTRA_DATE_FORMATS = ["dd/MM/yyyy", "yyyy/MM/dd", "MM-dd-yyyy", "MMM dd, yyyy", "dd MMMM yyyy", "dd.MM.yyyy"]
ALL_DATE_FORMATS = STANDARD_DATE_FORMATS + EXTRA_DATE_FORMATS

_FIELD_SHAPES = [("MMMM", "[A-Za-z]+"), ("MMM", "[A-Za-z]{3}"), ("yyyy", "[0-9]{4}"),
                 ("MM", "[0-9]{2}"), ("dd", "[0-9]{2}")]


def shape_regex(fmt: str) -> str:
    """Anchored regex of the exact text shape a date pattern produces."""
    out, i = [], 0
    while i < len(fmt):
        for token, shape in _FIELD_SHAPES:
            if fmt.startswith(token, i):
                out.append(shape)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + r"\z"


def parse_date(c: Column, fmt: str) -> Column:
    """Date when the whole value is a real date in ``fmt``; else NULL."""
    return F.when(c.rlike(shape_regex(fmt)), F.try_to_date(c, fmt))


def first_date(c: Column, formats) -> Column:
    """Date from the first of ``formats`` that reads the whole value."""
    return F.coalesce(*[parse_date(c, f) for f in formats])


def candidate_dates(c: Column, formats=ALL_DATE_FORMATS) -> Column:
    """Distinct dates the value could mean under any of ``formats`` (possibly empty)."""
    return F.array_distinct(F.array_compact(F.array(*[parse_date(c, f) for f in formats])))


def matching_formats(c: Column, formats=ALL_DATE_FORMATS) -> Column:
    """The formats, in order, under which the whole value is a real date."""
    return F.array_compact(F.array(*[F.when(parse_date(c, f).isNotNull(), F.lit(f)) for f in formats]))


UTC_SECOND_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def parse_utc_second(c: Column) -> Column:
    """Instant from ``yyyy-MM-ddTHH:mm:ssZ`` text; NULL when not a real time."""
    return F.when(c.rlike("^" + UTC_SECOND_PATTERN + r"\z"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def format_utc_second(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` without any zone shift."""
    text = ts.cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("Z"))


# Date pattern tokens rendered as strftime directives, for SQL engines.
_STRFTIME = [("MMMM", "%B"), ("MMM", "%b"), ("yyyy", "%Y"), ("MM", "%m"), ("dd", "%d")]
_RE2_SHAPES = [("MMMM", "[A-Za-z]+"), ("MMM", "[A-Za-z]{3}"), ("yyyy", "[0-9]{4}"), ("MM", "[0-9]{2}"), ("dd", "[0-9]{2}")]


def _translate(fmt: str, table, literal) -> str:
    out, i = [], 0
    while i < len(fmt):
        for token, repl in table:
            if fmt.startswith(token, i):
                out.append(repl)
                i += len(token)
                break
        else:
            out.append(literal(fmt[i]))
            i += 1
    return "".join(out)


def parse_date_sql(c: str, fmt: str) -> str:
    """SQL (DuckDB) for ``parse_date``: exact shape, then a strict parse."""
    shape = _translate(fmt, _RE2_SHAPES, lambda ch: "\\." if ch == "." else ch)
    return (f"CASE WHEN regexp_full_match({c}, '{shape}') "
            f"THEN CAST(try_strptime({c}, '{_translate(fmt, _STRFTIME, lambda ch: ch)}') AS DATE) END")


def first_date_sql(c: str, formats) -> str:
    return "coalesce(" + ", ".join(parse_date_sql(c, f) for f in formats) + ")"
