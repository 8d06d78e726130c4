"""The store of language tags: one tag per detector and text, made once."""

from pyspark.sql import functions as F

from babeltide.operators import detector as det
from babeltide.operators import tag_store as store
from babeltide.plans import common, tags
from babeltide.plans.detection import detect_fixed


def rows_in(spark, root, model):
    return spark.read.parquet(f"{root}/{store.detector_digest(model)}").count()


def test_only_texts_without_a_tag_are_tagged(spark, sf0001, tmp_path):
    root, model = str(tmp_path), common.stored_detector(spark, sf0001, 1)
    lines = common.table(spark, sf0001, "line_texts").select("text")
    texts = lines.distinct().count()
    store.tag_missing(root, model, lines.limit(50))
    assert rows_in(spark, root, model) < texts
    for _ in range(2):
        store.tag_missing(root, model, lines, lines.limit(0))
        assert rows_in(spark, root, model) == texts


def test_another_detector_finds_no_tags(spark, sf0001, tmp_path):
    model = common.stored_detector(spark, sf0001, 1)
    weights = list(det.classifier_of(model).weights.toArray())
    layers = list(det.classifier_of(model).getLayers())
    changed = det.assemble(det.settings_of(model), det.mlp_from_weights(spark, layers, [weights[0] + 1e-9, *weights[1:]]), det.labels_of(model))
    same = det.assemble(det.settings_of(model), det.mlp_from_weights(spark, layers, weights), det.labels_of(model))
    assert store.detector_digest(model) == store.detector_digest(same) != store.detector_digest(changed)
    store.tag_missing(str(tmp_path), model, spark.createDataFrame([("a text",)], "text string"))
    assert store.stored_tags(spark, str(tmp_path), changed).isEmpty()


def test_jobs_share_the_store(spark, odd_dir, sf0001):
    for base in (odd_dir, sf0001):
        found = tags.tag_store(spark, base).toPandas()
        assert not found.duplicated(["model_id", "text_digest"]).any()
        columns = ["sub_id", "rev", "lang"]
        assert sorted(map(str, tags.tag_messages(spark, base).collect())) == sorted(map(str, detect_fixed(spark, base).select(columns).collect()))
        lines = common.table(spark, base, "line_texts")
        for model_id in (1, 2):
            expected = det.tag(lines, common.stored_detector(spark, base, model_id), "text", "lang")
            assert sorted(map(str, tags.tag_corpus(spark, base, model_id).collect())) == sorted(map(str, expected.collect()))
            digests = expected.where("text is not null").select(F.sha2("text", 256), "lang").distinct().collect()
            known = {(d, lang) for m, d, lang in found.itertuples(index=False) if m == model_id}
            assert {tuple(r) for r in digests} <= known
