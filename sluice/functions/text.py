"""String predicates and rewrites used across the cleaning jobs.

Spark's ``trim`` only removes U+0020 spaces and its regex ``$`` also matches
before a final newline, so whitespace work uses explicit Unicode-aware
patterns anchored with ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (space, tab, CR, LF, no-break space...).
EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"
# Any run of Unicode white space.
WHITESPACE_RUN = r"(?U)\s+"
# Runs of tab, line feed and carriage return.
CONTROL_BREAK_RUN = r"[\t\n\r]+"
# Values that are empty or only white space.
BLANK = r"(?U)^\s*\z"
# Whole value is an optionally negative integer / plain ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def trim_unicode(c: Column) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def collapse_breaks(c: Column) -> Column:
    """Turn each run of tab, CR and LF into one space; other spaces stay."""
    return F.regexp_replace(c, CONTROL_BREAK_RUN, " ")


def squish(c: Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim the ends."""
    return trim_unicode(F.regexp_replace(c, WHITESPACE_RUN, " "))


def is_blank(c: Column) -> Column:
    """True when NULL, empty or only white space."""
    return c.isNull() | c.rlike(BLANK)


def title_case(c: Column) -> Column:
    """Upper-case the first character of each U+0020-separated word and lower-case the rest.

    Spark's ``initcap`` applies Unicode title case, which leaves some scripts
    (Georgian, for one) unchanged, so words are cased explicitly instead.
    """
    words = F.split(c, " ", -1)
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                             F.lower(w.substr(F.lit(2), F.length(w))))),
                        " ")


def whole_int(c: Column, type_name: str = "bigint") -> Column:
    """Parse text that is entirely an optionally signed integer; else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def digits_int(c: Column) -> Column:
    """Parse text made only of ASCII digits into a bigint; NULL otherwise or on overflow."""
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("bigint"))


def json_of(*cols) -> Column:
    """The named columns as one JSON object, NULL fields kept."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


# The Unicode White_Space characters, as an RE2 class for SQL engines whose \s is ASCII-only.
UNICODE_SPACE_CLASS_SQL = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trim_unicode_sql(c: str) -> str:
    """SQL (RE2) for ``trim_unicode``."""
    return f"regexp_replace({c}, '^{UNICODE_SPACE_CLASS_SQL}+|{UNICODE_SPACE_CLASS_SQL}+$', '', 'g')"
