"""Defect injection: corrupt any DataFrame reproducibly, to test cleaning jobs at scale.

Every decision draws from ``draw(seed, salt, key)`` (see
``sluice.functions.draws``), so a corrupted table is a pure function of the
clean table, the seed and the rates.  Each operator is a single projection,
with at most an ``explode`` to add rows; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.dates import ALL_DATE_FORMATS, STANDARD_DATE_FORMATS
from sluice.functions.draws import draw, draw_index, pick, with_draws
from sluice.functions.text import title_case


def _key(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def exact_duplicates(df: DataFrame, key, seed=42, rate: float = 0.1) -> DataFrame:
    """Every row once, and a second identical copy when u('dup') < rate."""
    copies = F.when(draw(seed, "dup", _key(key)) < rate, 2).otherwise(1)
    cols = df.columns
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(*cols)


def orphan_keys(df: DataFrame, key, col: str, seed=42, rate: float = 0.3,
                base: int = 900_000_000, spread: int = 100_000) -> DataFrame:
    """Point a share of foreign keys into ``base .. base+spread-1``, a range no parent uses."""
    staged = with_draws(df, seed, _key(key), {"_hit": "orphan", "_val": "orphan_value"})
    hit = F.col("_hit") < rate
    new_key = (F.lit(base) + F.floor(F.col("_val") * spread)).cast("bigint")
    return staged.withColumns({col: F.when(hit, new_key).otherwise(F.col(col)), "orphaned": hit}).drop("_hit", "_val")


# Four spellings of a money amount, by spelling number.
AMOUNT_SPELLINGS = ["plain 2 decimals", "dollar sign", "4 decimals", "whole number"]
# Spellings of a boolean, as (true, false) pairs.
BOOLEAN_SPELLINGS = [("true", "false"), ("True", "False"), ("1", "0"), ("yes", "no")]


def string_types(df: DataFrame, key, amount: str, date: str, flag: Column, seed=42,
                 with_choices: bool = False) -> DataFrame:
    """Render amount, date and a boolean as the mixed strings a text feed delivers."""
    staged = with_draws(df, seed, _key(key), {"_a": "amount", "_d": "date", "_b": "bool"},
                        {"_a": 4, "_d": len(STANDARD_DATE_FORMATS), "_b": len(BOOLEAN_SPELLINGS)})
    p = F.round(F.col(amount).cast("decimal(38,10)"), 2)
    a, d, b = F.col("_a"), F.col("_d"), F.col("_b")
    two = p.cast("decimal(38,2)").cast("string")
    amount_s = (F.when(a == 0, two).when(a == 1, F.concat(F.lit("$"), two))
                .when(a == 2, p.cast("decimal(38,4)").cast("string"))
                .otherwise(F.round(p, 0).cast("bigint").cast("string")))
    date_s = F.coalesce(*[F.when(d == i, F.date_format(F.col(date), f)) for i, f in enumerate(STANDARD_DATE_FORMATS)])
    bool_s = F.when(flag, pick([t for t, _ in BOOLEAN_SPELLINGS], b)).otherwise(pick([f for _, f in BOOLEAN_SPELLINGS], b))
    out = staged.withColumns({amount: amount_s, date: date_s, "_flag": bool_s})
    if with_choices:
        out = out.withColumns({"amount_spelling": a, "date_spelling": d, "flag_spelling": b})
    return out.drop("_a", "_d", "_b")


def nulls(df: DataFrame, key, rates: dict[str, float], seed=42) -> DataFrame:
    """Null each column independently when u('null_<column>') < its rate."""
    k = _key(key)
    return df.withColumns({c: F.when(draw(seed, f"null_{c}", k) >= r, F.col(c)) for c, r in rates.items()})


def entity_duplicates(df: DataFrame, key: str, seed=42, rate: float = 0.5, max_copies: int = 3,
                      id_stride: int = 4) -> DataFrame:
    """Add 1..max_copies copies of some rows that differ only in a new ``row_id``.

    The original gets ``row_id = stride * key`` and copy j gets ``+ j``, so ids
    stay unique as long as ``max_copies < stride``.
    """
    if max_copies >= id_stride:
        raise ValueError("max_copies must be below id_stride to keep row ids unique")
    k = F.col(key)
    extra = F.when(draw(seed, "edup", k) < rate, 1 + F.floor(draw(seed, "edup_n", k) * max_copies)).otherwise(0)
    cols = df.columns
    return (df.withColumn("_j", F.explode(F.sequence(F.lit(0), extra.cast("int"))))
            .select((F.lit(id_stride) * k + F.col("_j")).alias("row_id"), *cols))


def date_spellings(df: DataFrame, key, date: str, formats=ALL_DATE_FORMATS, seed=42, salt: str = "date_fmt") -> DataFrame:
    """Write each date in a format chosen per row; adds ``format_index``."""
    staged = with_draws(df, seed, _key(key), {"format_index": salt}, {"format_index": len(formats)})
    i = F.col("format_index")
    rendered = F.coalesce(*[F.when(i == n, F.date_format(F.col(date), f)) for n, f in enumerate(formats)])
    return staged.withColumn(date, rendered)


def casing(df: DataFrame, key, cols, seed=42) -> DataFrame:
    """Per cell: lower, upper, title, random per character, or unchanged."""
    k = _key(key)
    df = with_draws(df, seed, k, {f"_style_{c}": f"case_{c}" for c in cols}, {f"_style_{c}": 5 for c in cols})
    out = {}
    for c in cols:
        v = F.col(c)
        style = F.col(f"_style_{c}")
        positions = F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1)))
        chars = F.transform(positions, lambda i: F.when(
            draw(seed, F.concat(F.lit(f"case_{c}:"), i.cast("string")), k) < 0.5, F.upper(v.substr(i, F.lit(1))))
            .otherwise(F.lower(v.substr(i, F.lit(1)))))
        random_case = F.when(v.isNull() | (F.length(v) == 0), v).otherwise(F.array_join(chars, ""))
        out[c] = (F.when(style == 0, F.lower(v)).when(style == 1, F.upper(v)).when(style == 2, title_case(v))
                  .when(style == 3, random_case).otherwise(v))
    return df.withColumns(out).drop(*[f"_style_{c}" for c in cols])


# Padding strings, by number: space, two spaces, tab, LF, CR LF, space-tab-space, no-break space.
PADS = [" ", "  ", "\t", "\n", "\r\n", " \t ", "\u00a0"]


def whitespace(df: DataFrame, key, cols, seed=42, rate: float = 0.4) -> DataFrame:
    """Pad either side of each value, independently, with one of the padding strings."""
    k = _key(key)
    out = {}
    for c in cols:
        left = F.when(draw(seed, f"ws_left_{c}", k) < rate, pick(PADS, draw_index(seed, f"ws_left_pad_{c}", k, 7))).otherwise("")
        right = F.when(draw(seed, f"ws_right_{c}", k) < rate, pick(PADS, draw_index(seed, f"ws_right_pad_{c}", k, 7))).otherwise("")
        out[c] = F.concat(left, F.col(c), right)
    return df.withColumns(out)


# The fourteen email malformations, by kind number.
EMAIL_BREAKS = ["empty", "n/a", "no at sign", "doubled at sign", "no local part", "no domain dots",
                "trailing dot", "leading dot", "dot after at sign", "space before at sign", "no top-level domain",
                "trailing line feed", "padded", "phone number"]


def bad_emails(df: DataFrame, key, email: Column, seed=42, rate: float = 0.3, out_col: str = "email") -> DataFrame:
    """Replace a share of addresses by one of fourteen malformations; ``kind`` names which."""
    staged = with_draws(df.withColumn("_base", email), seed, _key(key), {"_u": "email", "_k": "email_kind"},
                        {"_k": len(EMAIL_BREAKS)}).withColumn("_kind", F.when(F.col("_u") < rate, F.col("_k")))
    email = F.col("_base")
    local = F.substring_index(email, "@", 1)
    domain = F.substring_index(email, "@", -1)
    kind = F.col("_kind")
    broken = [
        F.lit(""), F.lit("n/a"), F.replace(email, F.lit("@"), F.lit("")), F.replace(email, F.lit("@"), F.lit("@@")),
        F.concat(F.lit("@"), domain), F.concat(local, F.lit("@"), F.replace(domain, F.lit("."), F.lit(""))),
        F.concat(email, F.lit(".")), F.concat(F.lit("."), email), F.concat(local, F.lit("@."), domain),
        F.concat(local, F.lit(" @"), domain), F.regexp_replace(email, r"\.test\z", ""),
        F.concat(email, F.lit("\n")), F.concat(F.lit(" "), email, F.lit(" ")), F.lit("555-0100"),
    ]
    value = email
    for i in range(len(broken) - 1, -1, -1):
        value = F.when(kind == i, broken[i]).otherwise(value)
    return staged.withColumns({out_col: value, "kind": kind}).drop("_base", "_u", "_k", "_kind")


# Replacement values for out-of-range ages and ratings.
BAD_AGES = [-5, 0, 150, 999]
BAD_RATINGS = [-1, 0, 6, 10]


def out_of_range(df: DataFrame, key: Column, as_of_date: str, seed=42, rate: float = 0.2) -> DataFrame:
    """Give a share of sales exactly one business-rule violation; ``violation`` is the rule number.

    Expects unit_price, quantity, discount_percent, sale_date, customer_age and rating.
    """
    staged = with_draws(df, seed, key, {"_bad": "bad", "_rule": "rule", "_v": "value"}, {"_rule": 6})
    staged = staged.withColumn("_r", F.when(F.col("_bad") < rate, F.col("_rule")))
    rule, v = F.col("_r"), F.col("_v")
    vi = F.floor(v * 4).cast("int")
    c = F.col
    return staged.withColumns({
        "unit_price": F.when(rule == 0, -c("unit_price")).otherwise(c("unit_price")),
        "quantity": F.when(rule == 1, -c("quantity")).otherwise(c("quantity")),
        "discount_percent": F.when(rule == 2, (101 + F.floor(v * 400)).cast("decimal(5,2)")).otherwise(c("discount_percent")),
        "sale_date": F.when(rule == 3, F.date_add(F.lit(as_of_date).cast("date"), (1 + F.floor(v * 365)).cast("int")))
                      .otherwise(c("sale_date")),
        "customer_age": F.when(rule == 4, pick(BAD_AGES, vi)).otherwise(c("customer_age")),
        "rating": F.when(rule == 5, pick(BAD_RATINGS, vi).cast("decimal(3,1)")).otherwise(c("rating")),
        "violation": rule,
    }).drop("_bad", "_rule", "_v", "_r")


def delimited_lists(df: DataFrame, key: str, name: str, kind: str, seed=42) -> DataFrame:
    """Pack tags (words of ``name``), categories (words of ``kind``) and related ids into strings."""
    k = F.col(key)
    df = with_draws(df, seed, k, {"_m": "nrel"}, {"_m": 6})
    words = F.split(F.col(name), " ")
    tags = F.array_join(F.slice(words, 1, (1 + F.floor(draw(seed, "ntags", k) * 5)).cast("int")), ",")
    cats = F.array_join(F.slice(F.split(F.col(kind), " "), 1, (1 + F.floor(draw(seed, "ncat", k) * 3)).cast("int")), ", ")
    m = F.col("_m")
    ids = F.sequence(k + 1, k + F.greatest(m, F.lit(1)).cast("bigint"))
    dup = (m >= 2) & (draw(seed, "reldup", k) < 0.2)
    ids = F.when(dup, F.concat(F.slice(ids, 1, m - 1), F.slice(ids, 1, 1))).otherwise(ids)
    related = F.when(m == 0, F.lit("")).otherwise(F.array_join(F.transform(ids, lambda x: x.cast("string")), ","))
    return df.withColumns({"tags": tags, "categories": cats, "related_ids": related}).drop("_m")


# Awkward text swapped into names, by kind number.
SPECIAL_TEXT_KINDS = ["replacement character", "NUL byte", "markup", "emoji", "null token", "multi-script"]


def special_text(df: DataFrame, key, col: str, seed=42, rate: float = 0.3) -> DataFrame:
    """Swap multi-script, control-character, markup, emoji and null-token text into a column."""
    staged = with_draws(df, seed, _key(key), {"_u": "special", "_k": "special_kind"}, {"_k": 6})
    staged = staged.withColumn("_kind", F.when(F.col("_u") < rate, F.col("_k")))
    v = F.col(col)
    kind = F.col("_kind")
    variants = [
        F.concat(v, F.lit(" \ufffd")),
        F.concat(F.substring(v, 1, 1), F.lit("\u0000"), F.expr(f"substring(`{col}`, 2)")),
        F.concat(F.lit("<b>"), v, F.lit("</b>")),
        F.concat(v, F.lit(" \U0001F600")),
        F.lit("NULL"),
        F.concat(v, F.lit(" Ñø-Ωλ-東")),
    ]
    value = v
    for i in range(len(variants) - 1, -1, -1):
        value = F.when(kind == i, variants[i]).otherwise(value)
    return staged.withColumns({col: value, "kind": kind}).drop("_u", "_k", "_kind")


def padded_keys(df: DataFrame, key, col: str, out_col: str, seed=42, rate: float = 0.4, width: int = 10) -> DataFrame:
    """Stringify a key and zero-pad a share of them; never truncates longer values."""
    s = F.col(col).cast("string")
    pad = (draw(seed, "pad", _key(key)) < rate) & (F.length(s) < width)
    return df.withColumns({out_col: F.when(pad, F.lpad(s, width, "0")).otherwise(s), "padded": F.coalesce(pad, F.lit(False))})
