"""Text files that give back every value as it was: CSV and JSON beside Parquet.

Plain CSV can't tell NULL from empty text in every reader, and line breaks or
NUL inside a field break its rows.  Here a field writes NULL as ``\\N`` and the
characters backslash, line feed, carriage return and NUL as ``\\\\``, ``\\n``,
``\\r`` and ``\\0``, so a record is always one line and large files can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Characters that a CSV field can't hold as they are, and what stands for them after a backslash.
ESCAPED = {"\n": "n", "\r": "r", "\0": "0"}

TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
OPTIONS = {
    "csv": TIMES | {"header": "true", "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": "\\N",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"},
    "json": TIMES | {"mode": "FAILFAST"},
    "parquet": {},
}


def escape(c: Column) -> Column:
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, letter in ESCAPED.items():
        out = F.replace(out, F.lit(raw), F.lit("\\" + letter))
    return out


def unescape(c: Column) -> Column:
    """Undoes ``escape``; what lies between doubled backslashes holds no other backslash than those of line breaks and NUL."""
    def plain(part: Column) -> Column:
        for raw, letter in ESCAPED.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(raw))
        return part

    return F.array_join(F.transform(F.split(c, r"\\\\", -1), plain), "\\")


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, StringType)})


def write_files(df: DataFrame, path: str, fmt: str) -> None:
    """Writes ``df`` as ``csv``, ``json`` or ``parquet`` files that ``read_files`` gives back unchanged."""
    (_texts(df, escape) if fmt == "csv" else df).write.mode("overwrite").format(fmt).options(**OPTIONS[fmt]).save(path)


def read_files(spark: SparkSession, inputs: list[tuple[str, str]], schema: StructType) -> DataFrame:
    """All rows of several (path, format) inputs as one table of ``schema``, with ``format`` and the name of the ``file``.

    A record that doesn't fit the schema stops the job.
    """
    out = None
    for path, fmt in inputs:
        # the reader turns an absent field into NULL, and CSV needs its columns in the order of the header
        df = spark.read.schema(schema).format(fmt).options(**OPTIONS[fmt]).load(path)
        df = df.withColumns({"format": F.lit(fmt), "file": F.col("_metadata.file_name")})
        if fmt == "csv":
            df = df.withColumns({f.name: unescape(F.col(f"`{f.name}`")) for f in schema if isinstance(f.dataType, StringType)})
        out = df if out is None else out.unionByName(df)
    return out
