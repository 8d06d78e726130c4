"""Finding the fields of an unknown table that hold running text."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from babeltide.functions.text import is_blank, white_space_words
from babeltide.operators import detector as det
from babeltide.session import ensure_checkpoint_dir

#: Words that the values of a text field have on average, at least.
LEAST_WORDS = 3


def string_fields(schema: StructType, parents: tuple[str, ...] = ()) -> dict[str, Column]:
    """The strings of each string field as an array: columns of strings or of
    string arrays, also inside structs, where they are named like ``client.app``."""
    found: dict[str, Column] = {}
    for field in schema:
        names = (*parents, field.name)
        column = F.col(".".join("`" + n.replace("`", "``") + "`" for n in names))
        if isinstance(field.dataType, StructType):
            found |= string_fields(field.dataType, names)
        elif isinstance(field.dataType, StringType):
            found[".".join(names)] = F.array(column)
        elif isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StringType):
            found[".".join(names)] = F.coalesce(column, F.array().cast("array<string>"))
    return found


def describe_text(df: DataFrame, model: PipelineModel) -> DataFrame:
    """``field, is_text, lang, n_values, n_distinct, n_words, share`` for every
    string field of ``df``: a row per language for text, else one row.

    Equal values are counted before anything else, so each is tagged once, and
    only those of text fields are.  Blank values don't count."""
    fields = string_fields(df.schema)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    names = spark.createDataFrame([(f,) for f in fields], "field string")
    if not fields:
        return names.selectExpr("field", "false is_text", "'' lang", "0L n_values", "0L n_distinct", "0L n_words", "0D share")
    entries = F.array(*[F.struct(F.lit(f).alias("field"), values.alias("values")) for f, values in fields.items()])
    values = df.select(F.inline(entries)).select("field", F.explode("values").alias("value")).where(~is_blank("value"))
    counted = values.groupBy("field", "value").agg(F.count("*").alias("n")).withColumn("words", F.size(white_space_words("value")) * F.col("n"))
    counted = counted.checkpoint(eager=True)
    totals = counted.groupBy("field").agg(F.sum("n").alias("total"), (F.sum("words") >= LEAST_WORDS * F.sum("n")).alias("is_text"))
    sums = [F.sum("n").alias("n_values"), F.count("*").alias("n_distinct"), F.sum("words").alias("n_words")]
    # one row per field of the schema
    text = counted.join(F.broadcast(totals.where("is_text").select("field")), "field", "left_semi")
    other = counted.join(F.broadcast(totals.where("is_text").select("field")), "field", "left_anti")
    found = det.tag(text, model, "value", "lang").groupBy("field", "lang").agg(*sums)
    found = found.unionByName(other.groupBy("field", F.lit(None).cast("string").alias("lang")).agg(*sums))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(totals, "field", "left").join(found, "field", "left").select(
        "field", F.coalesce("is_text", F.lit(False)).alias("is_text"), "lang", none("n_values"), none("n_distinct"), none("n_words"),
        (F.col("n_values") / F.col("total")).alias("share"),
    )
