"""CSV export and import that keep text values exactly.

Every field is quoted and written without whitespace trimming, so line
breaks, carriage returns, quotes, separators and padding survive.  Spark
reads both an unquoted empty field and ``""`` as null by default, so a null
is written as a private-use marker character instead; an empty string stays
``""`` and reads back as an empty string.  A value that consists of markers
only is written with one more, which reading takes off again.  Reading allows
values that span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARKER = "\ue000"

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": NULL_MARKER,
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "nullValue": NULL_MARKER,
}


def _where_all_markers(df: DataFrame, least: int, change) -> DataFrame:
    """``df`` with ``change`` made to texts of ``least`` or more markers only."""
    fits = lambda c: c.rlike(rf"\A{NULL_MARKER}{{{least},}}\z")
    texts = {f.name for f in df.schema if isinstance(f.dataType, StringType)}
    columns = [(name, F.col(f"`{name}`")) for name in df.columns]
    return df.select(*[F.when(fits(c), change(c)).otherwise(c).alias(name) if name in texts else c for name, c in columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header row to a new folder."""
    marked = _where_all_markers(df, 1, lambda c: F.concat(F.lit(NULL_MARKER), c))
    marked.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read by header names; with a schema, columns are matched by name."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return _where_all_markers(reader.csv(path), 2, lambda c: F.substr(c, F.lit(2)))
