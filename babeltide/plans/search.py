"""English searches over messages of every language, through their translations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babeltide.functions.text import white_space_words, words
from babeltide.operators import translate as tr
from babeltide.operators.ranking import top_k_per_group
from babeltide.plans import common
from babeltide.plans.translation import translate_routed
from babeltide.session import job_path
from babeltide.sources.tables import table_state
from babeltide.sources.versions import current, read_parquet, write_parquet

#: Tables that translations follow from; an index holds until one of them changes.
SOURCES = ("submissions", "detectors", "detector_weights", "mt_models", "lexicon")


def write_index(spark: SparkSession, translated: DataFrame, root: str) -> None:
    """Write how often each word occurs in each row of ``translated(sub_id,
    lang, translation)``, with the row's number of words, ordered by word, so
    that a search reads only the parts that hold its words."""
    found = words("translation")
    docs = translated.where("translation is not null").select("sub_id", "lang", F.size(found).alias("n"), found.alias("words"))
    # a text without words counts as one, too
    said = docs.select("sub_id", "lang", "n", F.explode_outer("words").alias("word"))
    postings = said.groupBy("word", "sub_id", "lang", "n").agg(F.count("*").alias("f"))
    write_parquet(spark, postings.repartitionByRange("word", "sub_id").sortWithinPartitions("word"), root + "/postings")
    sizes = docs.agg(F.count("*").alias("n_docs"), F.avg("n").alias("mean_words"))
    write_parquet(spark, sizes.coalesce(1), root + "/sizes")


def search(spark: SparkSession, root: str, searches: DataFrame, best: int = 10) -> DataFrame:
    """``search, rank, sub_id, lang, score``: the ``best`` messages for each text
    in ``searches(search)``, by BM25.  Words that many messages hold count for
    little, as do repeats and long messages."""
    sizes = read_parquet(spark, root + "/sizes").first()
    asked = searches.select("search", F.explode(F.array_distinct(words("search"))).alias("word")).distinct()
    postings = read_parquet(spark, root + "/postings")
    wanted = postings.join(asked.select("word").distinct(), "word", "left_semi")
    held = wanted.groupBy("word").agg(F.count("*").alias("d"))
    rarity = F.log(1 + (F.lit(sizes["n_docs"]) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    gain = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("n") / F.lit(sizes["mean_words"]))
    scored = wanted.join(asked.join(held, "word"), "word").groupBy("search", "sub_id", "lang").agg(F.round(F.sum(gain), 6).alias("score"))
    top = top_k_per_group(scored, ["search"], [F.col("score").desc(), F.col("sub_id")], best, "sub_id")
    return top.select("search", F.col("rank").cast("int"), "sub_id", "lang", "score")


def search_all_languages(spark: SparkSession, base: str, searches: list[str] | None = None) -> DataFrame:
    """The best messages of any language for English ``searches``; by default
    for all two-word translations in the lexicon of the Spanish model.

    Messages are translated and indexed once; later searches read the index."""
    root = job_path(spark, "search", table_state(spark, base, *SOURCES))
    if current(spark, root + "/sizes") is None:
        write_index(spark, translate_routed(spark, base), root)
    if searches is not None:
        asked = spark.createDataFrame([(s,) for s in searches], "search string")
    else:
        model = tr.english_models(common.table(spark, base, "mt_models")).where("lang = 'spa'").select("model_id")
        entries = common.table(spark, base, "lexicon").join(F.broadcast(model), "model_id", "left_semi")
        asked = entries.select(F.col("translation").alias("search")).where(F.size(white_space_words("search")) == 2).distinct()
    return search(spark, root, asked)
