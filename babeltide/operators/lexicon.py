"""Word-for-word translation: every word of a text looked up in the lexicon of
its language's model.

Texts are translated whole, in the task that holds their lexicon.  Lexicons of
up to ``CARRIED`` characters travel with the translating function, and no text
moves.  Larger ones are dealt out together with the texts: each language gets as
many tasks as its share of the rows asks for, and each of these tasks gets that
language's lexicon first and then its texts.  One language's lexicon fits in a
worker's memory either way, as any model must.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from babeltide.functions.text import WORD_PATTERN, word_and_gap_pieces
from babeltide.session import ensure_checkpoint_dir

#: Characters of lexicons that are sent to every worker.
CARRIED = 64_000_000


def model_lexicon(lexicon: DataFrame, models: DataFrame) -> DataFrame:
    """Lexicon rows of the given models: ``model_id, key, translation`` with
    ``key`` the lower-cased word; repeated rows are ignored."""
    lex = lexicon.join(F.broadcast(models.select("model_id").distinct()), "model_id", "left_semi")
    return lex.groupBy("model_id", F.lower("word").alias("key")).agg(F.any_value("translation").alias("translation"))


def replaced(pieces: pa.ListArray, keys: pa.ListArray, words: pa.Array, translations: pa.Array) -> pa.Array:
    """Texts of ``pieces``, those found among ``words`` replaced.  A piece is
    looked up by its key, or as it is if the key is null."""
    flat = pieces.flatten()
    found = translations.take(pc.index_in(pc.coalesce(keys.flatten(), flat), value_set=words))
    ends = pc.cumulative_sum(pc.list_value_length(pieces)).cast(pa.int32())
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.coalesce(found, flat)), "")


def _of(batch: pa.RecordBatch, lang: str) -> pa.RecordBatch:
    return batch.filter(pc.equal(batch.column("lang"), lang))


def with_lexicon(
    df: DataFrame, text: Column, models: DataFrame, lexicon: DataFrame, out: str, lang_col: str = "lang", carried: int = CARRIED
) -> DataFrame:
    """``df`` with a column ``out``: ``text`` translated by its language's model.

    A word without an entry, and every space and punctuation mark, stays as it
    is.  ``out`` is null for null texts and for languages that ``models(lang,
    model_id)`` lacks.  Every row comes back once."""
    entries = model_lexicon(lexicon, models).where(F.col("key").rlike(f"^{WORD_PATTERN}$"))
    entries = entries.join(F.broadcast(models.select("lang", "model_id")), "model_id").select("lang", "key", "translation")
    size = entries.agg(F.sum(F.length("key") + F.length("translation"))).first()[0] or 0

    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(lang_col).alias("lang"), text.alias("text"))
    cut = packed.select("row", "lang", F.when(F.col("text").isNotNull(), word_and_gap_pieces("text")).alias("pieces"))
    # a key travels only where it differs from its piece
    keyed = cut.withColumn("keys", F.transform("pieces", lambda p: F.nullif(F.lower(p), p)))
    schema = StructType([keyed.schema["row"]]).add("translation", StringType())
    done = _carry(keyed, entries, schema) if size <= carried else _deal(keyed, entries, schema)
    return done.select("row.*", F.col("translation").alias(out))


def _carry(rows: DataFrame, entries: DataFrame, schema: StructType) -> DataFrame:
    """Translate ``rows`` where they are."""
    table = entries.toArrow().combine_chunks()
    lexicons = {}
    for lang in pc.unique(table.column("lang")).to_pylist():
        own = table.filter(pc.equal(table.column("lang"), lang)).combine_chunks()
        lexicons[lang] = [pa.concat_arrays(own.column(c).chunks) for c in ("key", "translation")]
    sent = rows.sparkSession.sparkContext.broadcast(lexicons)

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            usable = pc.and_(pc.is_valid(batch.column("pieces")), pc.is_in(batch.column("lang"), value_set=pa.array(list(known), pa.string())))
            rest = batch.filter(pc.invert(usable)).column("row")
            yield pa.RecordBatch.from_arrays([rest, pa.nulls(len(rest), pa.string())], schema.names)
            batch = batch.filter(usable)
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = _of(batch, lang)
                yield pa.RecordBatch.from_arrays([own.column("row"), replaced(own.column("pieces"), own.column("keys"), *known[lang])], schema.names)

    return rows.mapInArrow(translate, schema)


def _deal(rows: DataFrame, entries: DataFrame, schema: StructType) -> DataFrame:
    """Deal ``rows`` and ``entries`` to the same tasks and translate there.

    The rows are stored first, so that counting them doesn't repeat earlier
    work.  Rows of a language are dealt evenly, however often a text repeats."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = max(rows.count(), 1)
    # one row per language
    parts = rows.groupBy("lang").agg(F.ceil(F.count("*") * tasks / total).cast("int").alias("parts"))
    of_lang = F.broadcast(parts.where("lang is not null"))
    none = lambda c: F.lit(None).cast(c)
    texts = rows.join(of_lang, "lang", "left").select(
        "lang", F.pmod(F.monotonically_increasing_id(), F.coalesce("parts", F.lit(tasks))).cast("int").alias("part"),
        F.lit(True).alias("is_text"), "row", "pieces", "keys", none("array<string>").alias("words"), none("array<string>").alias("translations"),
    )
    grouped = entries.groupBy("lang").agg(F.collect_list(F.struct("key", F.coalesce("translation", "key").alias("to"))).alias("e"))
    models = grouped.join(of_lang, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("is_text"),
        none(rows.schema["row"].dataType).alias("row"), none("array<string>").alias("pieces"), none("array<string>").alias("keys"),
        F.col("e.key").alias("words"), F.col("e.to").alias("translations"),
    )

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lexicon = None, None
        for batch in batches:
            unusable = pc.or_(pc.is_null(batch.column("lang")), pc.and_(batch.column("is_text"), pc.is_null(batch.column("pieces"))))
            rest = batch.filter(unusable).column("row")
            yield pa.RecordBatch.from_arrays([rest, pa.nulls(len(rest), pa.string())], schema.names)
            batch = batch.filter(pc.invert(unusable))
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = _of(batch, lang)
                arrived = own.filter(pc.invert(own.column("is_text"))).slice(0, 1)
                if len(arrived):
                    held, lexicon = lang, [arrived.column(c).flatten() for c in ("words", "translations")]
                own = own.filter(own.column("is_text"))
                made = replaced(own.column("pieces"), own.column("keys"), *lexicon) if held == lang else pa.nulls(len(own), pa.string())
                yield pa.RecordBatch.from_arrays([own.column("row"), made], schema.names)

    dealt = texts.unionByName(models).repartition(tasks, "lang", "part").sortWithinPartitions("lang", "part", "is_text")
    return dealt.mapInArrow(translate, schema)
