"""Cleaning operators: parse mistyped values, normalize text, validate and grade.

Each returns Column expressions or a DataFrame built from one projection, so a
whole cleaning job stays one scan and one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import text as T

# --- numbers, booleans ---------------------------------------------------------

def parse_amount(c: Column, strip: str = "$,", precision: int = 10, scale: int = 2) -> Column:
    """Delete currency marks, then read a plain decimal rounded half up; NULL on failure."""
    cleaned = F.translate(c, strip, "")
    exact = F.when(cleaned.rlike(T.DECIMAL_TEXT), cleaned.try_cast("decimal(38,18)"))
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


# Spellings read as true; anything else (NULL included) is false.
TRUTHY = ["true", "1", "yes"]


def parse_boolean(c: Column, truthy=TRUTHY) -> Column:
    return F.coalesce(F.lower(c).isin(*truthy), F.lit(False))


def int_or_zero(c: Column) -> Column:
    return F.coalesce(T.whole_int(c, "int"), F.lit(0))


# --- casing and white space -----------------------------------------------------

def normalize_case(df: DataFrame, title=(), lower=(), upper=(), audit: bool = False) -> DataFrame:
    """Title-case, lower-case and upper-case the named columns; with ``audit``, add
    ``<col>_changed`` flags (NULL equals NULL)."""
    exprs = {c: T.title_case(F.col(c)) for c in title}
    exprs.update({c: F.lower(F.col(c)) for c in lower})
    exprs.update({c: F.upper(F.col(c)) for c in upper})
    if audit:
        df = df.withColumns({f"{c}_changed": ~e.eqNullSafe(F.col(c)) for c, e in exprs.items()})
    return df.withColumns(exprs)


def normalize_whitespace(df: DataFrame, cols, audit: bool = False) -> DataFrame:
    """Trim Unicode white space at both ends, then collapse inner tab/CR/LF runs to a space;
    with ``audit``, add ``bytes_trimmed``, the UTF-8 bytes removed over all the columns."""
    exprs = {c: T.collapse_breaks(T.trim_unicode(F.col(c))) for c in cols}
    if audit:
        removed = [F.coalesce(F.octet_length(F.col(c)) - F.octet_length(e), F.lit(0)) for c, e in exprs.items()]
        total = removed[0]
        for r in removed[1:]:
            total = total + r
        df = df.withColumn("bytes_trimmed", total)
    return df.withColumns(exprs)


# Control characters removed from text; tab, LF and CR are left to white-space cleaning.
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F]"
# Literal tokens that stand for a missing value.
NULL_TOKENS = ["NULL", "null"]


def fix_encoding(c: Column) -> Column:
    """Drop control characters, then turn literal NULL tokens into real NULLs."""
    stripped = F.regexp_replace(c, CONTROL_CHARS, "")
    return F.when(~stripped.isin(*NULL_TOKENS), stripped)


# --- email validation -----------------------------------------------------------

EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
# Values people type instead of an address.
EMAIL_PLACEHOLDERS = ["n/a", "none", "null", "-", "test"]
REASON_EMPTY = "Email is empty or null"
REASON_PLACEHOLDER = "Email is a placeholder value"
REASON_FORMAT = "Email does not match valid format pattern"
EMAIL_REASONS = [REASON_EMPTY, REASON_PLACEHOLDER, REASON_FORMAT]


def email_rejection(c: Column) -> Column:
    """First failing check, in order: empty, placeholder, format; NULL when valid."""
    return (F.when(c.isNull() | (c == ""), F.lit(REASON_EMPTY))
            .when(F.lower(c).isin(*EMAIL_PLACEHOLDERS), F.lit(REASON_PLACEHOLDER))
            .when(~c.rlike(EMAIL_PATTERN), F.lit(REASON_FORMAT)))


# --- range rules and severity ---------------------------------------------------

def sale_rules(as_of_date: str) -> list[tuple[str, Column]]:
    """The six business range rules for sales, in reporting order."""
    return [
        ("negative_price", F.col("unit_price") < 0),
        ("negative_quantity", F.col("quantity") < 0),
        ("discount_over_100", F.col("discount_percent") > 100),
        ("future_date", F.col("sale_date") > F.lit(as_of_date).cast("date")),
        ("invalid_age", (F.col("customer_age") < 1) | (F.col("customer_age") > 120)),
        ("invalid_rating", (F.col("rating") < 1) | (F.col("rating") > 5)),
    ]


def violated(rules: list[tuple[str, Column]]) -> Column:
    """Ordered array of the names of rules that are true; a NULL rule is not violated."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))


def violation_count(rules: list[tuple[str, Column]]) -> Column:
    """Number of rules that are true; a NULL rule is not violated."""
    total = F.lit(0)
    for _, pred in rules:
        total = total + F.when(pred, 1).otherwise(0)
    return total


def severity_of_count(n: Column) -> Column:
    return F.when(n == 0, "none").when(n == 1, "low").when(n <= 3, "medium").otherwise("high")


def severity(errors: Column) -> Column:
    return severity_of_count(F.size(errors))


def severity_route(sev: Column) -> Column:
    return F.when(sev == "none", "clean").when(sev == "high", "high_priority").otherwise("review")


# --- delimited lists ------------------------------------------------------------

def split_items(c: Column, sep: str = ",") -> Column:
    """Trimmed items of a packed list; NULL or empty gives an empty array."""
    items = F.transform(F.split(c, sep, -1), lambda x: T.trim_unicode(x))
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(items)


def item_ids(items: Column) -> Column:
    """Each item read as a whole integer, unparsable ones as 0."""
    return F.transform(items, lambda x: F.coalesce(T.whole_int(x), F.lit(0).cast("bigint")))
