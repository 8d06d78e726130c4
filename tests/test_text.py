"""Text expressions against hand-worked cases and Python slicing."""

from hypothesis import given, settings
from hypothesis import strategies as st

from babeltide.functions import text as T
from tests.brute import windows


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_char_windows_cases(spark):
    cases = [
        ("Hello world", 6, 3, ["Hello ", "lo wor", "world", "ld"]),
        ("abcdef", 6, 3, ["abcdef", "def"]),
        ("abcdefg", 6, 3, ["abcdef", "defg", "g"]),
        ("ab", 6, 3, ["ab"]),
        ("abc\n", 6, 3, ["abc\n", "\n"]),
        ("", 6, 3, []),
        (None, 6, 3, []),
        ("a\U0001F600bcdef", 6, 3, ["a\U0001F600bcde", "cdef", "f"]),
        ("abcdefgh", 2, 3, ["ab", "de", "gh"]),
    ]
    for value, w, s, expected in cases:
        assert _one(spark, T.char_windows("t", w, s), value) == expected, value


def test_window_settings_below_one_raise():
    import pytest

    with pytest.raises(ValueError):
        T.window_pattern(6, 0)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_char_windows_equal_python_slicing(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["w"] for r in df.select("i", T.char_windows("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == windows(t), repr(t)


def test_clean_text(spark):
    assert _one(spark, T.clean_text("t"), " 12 Straße ٣ a1b\n") == "STRASSE ٣ AB\n"


def test_words_keep_letters_whole(spark):
    assert _one(spark, T.words("t"), "El niño está aquí") == ["el", "niño", "está", "aquí"]


def test_sentences(spark):
    assert _one(spark, T.sentences("t"), "Hola, señor. ¿Qué tal?\nBien") == [
        "Hola, señor.", "¿Qué tal?", "Bien"]
    assert _one(spark, T.sentences("t"), "Dr. X paid 3.50") == ["Dr.", "X paid 3.", "50"]
    assert _one(spark, T.sentences("t"), "...") == []
    assert _one(spark, T.sentences("t"), "") == []
    assert _one(spark, T.sentences("t"), None) == []


def test_chunks_of_65_words(spark):
    sentence = " ".join(f"w{i}" for i in range(65))
    chunks = _one(spark, T.chunk_words(T.white_space_words("t"), 30), sentence)
    assert [len(c.split(" ")) for c in chunks] == [30, 30, 5]
    assert " ".join(chunks) == sentence


def test_one_trailing_carriage_return_removed(spark):
    assert _one(spark, T.drop_trailing_cr("t"), "a\r\r") == "a\r"
    assert _one(spark, T.drop_trailing_cr("t"), "a\rb") == "a\rb"


def test_blank_means_unicode_white_space(spark):
    df = spark.createDataFrame([("　 \t",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(T.is_blank("t")).collect()] == [True, False, True]
    assert _one(spark, T.normalize_channel("t"), " Email ") == "email"


# Scripts, marks, digits, punctuation, white space and emoji that every
# Unicode version in use agrees on.
_RANGES = [(0x20, 0x7E), (0xA0, 0x17F), (0x300, 0x36F), (0x391, 0x3C9), (0x410, 0x44F),
           (0x5D0, 0x5EA), (0x621, 0x64A), (0x660, 0x669), (0x905, 0x939), (0xE01, 0xE3A),
           (0x2000, 0x200A), (0x2028, 0x2029), (0x3000, 0x3002), (0x3041, 0x3096),
           (0x4E00, 0x4E80), (0xAC00, 0xAC40), (0x1F600, 0x1F64F)]
_ALPHABET = [chr(c) for a, b in _RANGES for c in range(a, b + 1)] + ["\t", "\n", "\r", "\x85"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(_ALPHABET), max_size=60), min_size=1, max_size=15))
def test_words_and_sentences_equal_python_regex(spark, texts):
    import regex

    ws = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    sentence = regex.compile(f"[^.!?\\n\\r{ws}][^.!?\\n\\r]*[.!?]*")
    word = regex.compile(r"[\p{L}\p{M}\p{N}_]+")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["w"], r["s"]) for r in df.select(
        "i", T.words("t").alias("w"), T.sentences("t").alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == [w.lower() for w in word.findall(t)], repr(t)
        assert got[i][1] == sentence.findall(t), repr(t)
