"""Reading the project's Parquet tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a table
folder.  Readers select only the columns a job needs so the scan prunes the
rest (``ReadSchema`` in the physical plan).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SUBMISSIONS_SCHEMA = StructType(
    [
        StructField("sub_id", LongType()),
        StructField("rev", IntegerType()),
        StructField("account_id", LongType()),
        StructField("channel", StringType()),
        StructField("region", StringType()),
        StructField("lang_hint", StringType()),
        StructField("created_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
        StructField(
            "client",
            StructType([StructField("app", StringType()), StructField("version", StringType())]),
        ),
        StructField("tags", ArrayType(StringType())),
    ]
)

LINE_TEXTS_SCHEMA = StructType(
    [
        StructField("shard", StringType()),
        StructField("line_no", LongType()),
        StructField("text", StringType()),
    ]
)

LINE_LABELS_SCHEMA = StructType(
    [
        StructField("shard", StringType()),
        StructField("line_no", LongType()),
        StructField("label", StringType()),
    ]
)

MT_MODELS_SCHEMA = StructType(
    [
        StructField("model_id", LongType()),
        StructField("src", StringType()),
        StructField("tgt", StringType()),
        StructField("max_words", IntegerType()),
        StructField("active", BooleanType()),
        StructField("created_at", TimestampType()),
    ]
)

DETECTORS_SCHEMA = StructType(
    [
        StructField("model_id", LongType()),
        StructField("hash_width", IntegerType()),
        StructField("window_size", IntegerType()),
        StructField("step_size", IntegerType()),
        StructField("clean", BooleanType()),
        StructField("norm_p", DoubleType()),
        StructField("hidden", ArrayType(IntegerType())),
        StructField("labels", ArrayType(StringType())),
        StructField("trained_at", TimestampType()),
    ]
)

SCHEMAS = {
    "submissions": SUBMISSIONS_SCHEMA,
    "line_texts": LINE_TEXTS_SCHEMA,
    "line_labels": LINE_LABELS_SCHEMA,
    "mt_models": MT_MODELS_SCHEMA,
    "detectors": DETECTORS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; tables with a declared schema are read with it."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def table_state(spark: SparkSession, base: str, *names: str) -> str:
    """A digest of the tables' files, by path, size and time: it changes
    whenever one of the tables does.  No file is opened."""
    found = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()
