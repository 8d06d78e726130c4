"""Label space: encoding, decoding, aliases, folding and hints."""

import pytest
from pyspark.sql import functions as F

from babeltide.operators.catalog import LabelSpace
from babeltide.sources.tables import read_table


@pytest.fixture(scope="module")
def space(spark, sf0001):
    return LabelSpace.from_catalog(read_table(spark, sf0001, "lang_catalog"))


def _map(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_sentinel_first_and_labels_sorted(space):
    assert space.labels[0] == "UNKNOWN"
    assert list(space.labels[1:]) == sorted(space.labels[1:])


def test_encode_ignores_case_and_blanks(spark, space):
    eng = space.labels.index("eng")
    got = _map(spark, space.encode, ["eng", " ENG\r\n", "\teng ", "en", "xyz", "", None])
    assert got == [eng, eng, eng, 0, 0, 0, 0]


def test_decode_inverts_encode(spark, space):
    n = space.size
    df = spark.createDataFrame([(i,) for i in [0, -1, n, None, 1, n - 1]], "i int")
    got = [r[0] for r in df.select(space.decode("i")).collect()]
    assert got == ["UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", space.labels[1], space.labels[n - 1]]


def test_nan_is_a_language(spark, space):
    assert _map(spark, space.resolve, ["nan", "zh-min-nan"]) == ["nan", "nan"]


def test_aliases_resolve(spark, space):
    assert _map(spark, space.resolve, ["en", " DE ", "zzz"]) == ["eng", "deu", "UNKNOWN"]


def test_fold_keeps_supported_labels_as_written(spark, space):
    assert _map(spark, space.fold_unsupported, [" ENG \r", "en", ""]) == [" ENG \r", "UNKNOWN", "UNKNOWN"]


def test_hints(spark, space):
    got = _map(spark, space.resolve_hint, ["en-US", "English", "zh-Hans", "auto", "", "en_GB", " es "])
    assert got == ["eng", "eng", "zho", None, None, "eng", "spa"]
