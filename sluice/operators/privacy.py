"""Column-level personal-data policies, applied in one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import trim_unicode


def _policy_expr(c: Column, action: str, param) -> Column:
    if action == "hash":
        norm = F.lower(trim_unicode(c))
        return F.when(norm != "", F.sha2(F.concat(F.lit(param or ""), norm), 256))
    if action == "initial":
        first = F.upper(F.substring(trim_unicode(c), 1, 1))
        return F.when(first != "", first)
    if action == "month":
        return F.trunc(F.to_date(c), "month")
    if action == "encrypt":
        # base64 breaks long texts into lines
        return F.translate(F.base64(F.aes_encrypt(c.cast("string"), F.lit(param), F.lit("GCM"))), "\r\n", "")
    raise ValueError(f"unknown policy {action!r}")


def protect_columns(df: DataFrame, policy: dict[str, tuple[str, object]]) -> DataFrame:
    """Apply a policy per column: ``drop``; ``hash`` (salted SHA-256 of the trimmed lower-cased value);
    ``initial`` (first character, upper-cased); ``month`` (first day of the month); ``encrypt``
    (AES-GCM with the given 16/24/32-byte key, base64).  Columns without a policy pass through."""
    out = []
    for name in df.columns:
        action, param = policy.get(name, ("keep", None))
        if action == "drop":
            continue
        out.append(F.col(name) if action == "keep" else _policy_expr(F.col(name), action, param).alias(name))
    return df.select(*out)


def decrypt_column(c: Column, key: str) -> Column:
    """Inverse of the ``encrypt`` policy."""
    return F.aes_decrypt(F.unbase64(c), F.lit(key), F.lit("GCM")).cast("string")
