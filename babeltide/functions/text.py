"""Text column expressions: cleaning, character windows, words and sentences.

All functions return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never run Python per row.  Regular
expressions run on the JVM, which matches code points rather than UTF-16
units, so a character outside the Basic Multilingual Plane is one character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, written out so the same
# class works in Java and RE2 regular expressions.
WHITE_SPACE_CLASS = (
    r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A word is a maximal run of letters, marks, numbers or underscore.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"

# A sentence starts with a character that is neither a terminator, a line
# break nor white space, runs up to the next terminator or line break, and
# keeps its run of terminators.  Only ASCII terminators end a sentence.
SENTENCE_PATTERN = (
    r"[^.!?\n\r" + WHITE_SPACE_CLASS + r"][^.!?\n\r]*[.!?]*"
)


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove characters U+0000-U+0020 from both ends (Java ``String.trim``)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def strip_white_space(c: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(_col(c), f"^[{ws}]+|[{ws}]+\\z", "")


def blank_to_null(c: Column | str) -> Column:
    """Turn an empty string into null."""
    c = _col(c)
    return F.when(c != "", c)


def is_blank(c: Column | str) -> Column:
    """True when the value is null or holds only Unicode white space."""
    c = _col(c)
    return c.isNull() | c.rlike(f"^[{WHITE_SPACE_CLASS}]*$")


def normalize_channel(c: Column | str) -> Column:
    """Channel name stripped of white space and lower-cased."""
    return F.lower(strip_white_space(c))


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, the remnant of a CRLF line end."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def clean_text(c: Column | str) -> Column:
    """The detector's cleaning step, in order: delete ASCII digits, apply full
    Unicode upper-casing (``ß`` becomes ``SS``), trim U+0020 at both ends.
    Tabs, line breaks and inner spaces stay."""
    return F.trim(F.upper(F.regexp_replace(_col(c), "[0-9]", "")))


def window_pattern(window: int, step: int) -> str:
    """Regex whose group 1 is the window at each offset 0, step, 2*step, ...

    The look-ahead captures up to ``window`` code points, then up to ``step``
    code points are consumed, so short tails are kept and a line of length L
    gives ceil(L / step) windows."""
    if window < 1 or step < 1:
        raise ValueError(f"window and step must be at least 1, got {window}, {step}")
    return f"(?s)(?=(.{{1,{window}}})).{{1,{step}}}"


def char_windows(c: Column | str, window: int = 6, step: int = 3) -> Column:
    """Array of character windows; null or empty text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(_col(c), F.lit(window_pattern(window, step)), 1),
        empty_string_array(),
    )


def char_windows_sql(expr: str, window: int = 6, step: int = 3) -> str:
    """SQL text of :func:`char_windows`, for ``SQLTransformer`` statements."""
    return (
        f"coalesce(regexp_extract_all({expr}, '{window_pattern(window, step)}', 1), "
        "cast(array() as array<string>))"
    )


CLEAN_SQL = "trim(upper(regexp_replace({expr}, '[0-9]', '')))"


def words(c: Column | str, lower: bool = True) -> Column:
    """Words of a text in order, lower-cased with the full Unicode mapping."""
    found = F.coalesce(F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0), empty_string_array())
    return F.transform(found, lambda w: F.lower(w)) if lower else found


def word_and_gap_pieces(c: Column | str) -> Column:
    """The text cut into alternating word and non-word pieces; joining them
    gives the text back."""
    return F.coalesce(
        F.regexp_extract_all(_col(c), F.lit(f"{WORD_PATTERN}|[^\\p{{L}}\\p{{M}}\\p{{N}}_]+"), 0),
        empty_string_array(),
    )


def words_with_neighbours(pieces: Column) -> Column:
    """The words among ``pieces`` (see :func:`word_and_gap_pieces`), in lower case,
    with the forms in which they may stand on a word list: ``word`` itself,
    ``joined_before`` and ``joined_after`` with the word beside it if only an
    apostrophe lies between, and ``ending`` with the punctuation mark after it if
    no further word touches that."""

    def forms(i: Column) -> Column:
        p = F.get(pieces, i)
        apostrophe = lambda gap: F.get(pieces, gap).isin("'", "\u2019")
        low = lambda n: F.lower(F.get(pieces, n))
        gap_after = F.get(pieces, i + 1)
        return F.struct(
            F.lower(p).alias("word"),
            F.when(apostrophe(i - 1), F.concat(low(i - 2), F.lit("'"), F.lower(p))).alias("joined_before"),
            F.when(apostrophe(i + 1), F.concat(F.lower(p), F.lit("'"), low(i + 2))).alias("joined_after"),
            F.when((F.length(gap_after) > 1) | F.get(pieces, i + 2).isNull(), F.concat(F.lower(p), F.left(gap_after, F.lit(1)))).alias("ending"),
        )

    # every second piece is a word
    first = F.when(F.get(pieces, F.lit(0)).rlike(f"^{WORD_PATTERN}"), 0).otherwise(1)
    places = F.when(F.size(pieces) > first, F.sequence(first, F.size(pieces) - 1, F.lit(2)))
    return F.transform(places, forms)


def sentences(c: Column | str, pattern: str = SENTENCE_PATTERN) -> Column:
    """Sentences of a text in order, terminators attached; text between
    sentences is dropped.  Null gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(pattern), 0), empty_string_array())


def has_sentences(c: Column | str) -> Column:
    """True if :func:`sentences` finds any; false for null."""
    return F.coalesce(_col(c).rlike(f"[^.!?\\n\\r{WHITE_SPACE_CLASS}]"), F.lit(False))


def white_space_words(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.coalesce(
        F.regexp_extract_all(_col(c), F.lit(f"[^{WHITE_SPACE_CLASS}]+"), 0), empty_string_array()
    )


def chunk_words(word_array: Column, max_words: int | Column) -> Column:
    """Consecutive groups of at most ``max_words`` words, each joined by one
    space; the last group may be shorter, and nothing is dropped."""
    m = max_words if isinstance(max_words, Column) else F.lit(max_words)

    def groups(found: Column) -> Column:
        last = F.ceil(F.size(found) / m).cast("int") - 1
        return F.when(F.size(found) <= 0, empty_string_array()).otherwise(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(found, i * m + 1, m), " "))
        )

    # as a lambda variable the words are found once, not once per group
    return F.transform(F.array(word_array), groups)[0]


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``length``)."""
    return F.length(_col(c))
