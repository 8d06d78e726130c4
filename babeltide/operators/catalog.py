"""The language catalog and the label space built from it.

Class index 0 is the sentinel ``UNKNOWN``; indices 1..N are the catalog
labels in ascending code-point order.  The label space is a bounded
dimension (one entry per language), so it is read once and turned into
literal arrays and maps that every executor gets inside the plan; lookups
then need neither a join nor a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babeltide.functions.text import (
    empty_string_array,
    blank_to_null,
    strip_controls,
    strip_white_space,
)

SENTINEL = "UNKNOWN"


CATALOG_TEXT_COLUMNS = ["label", "english", "wiki_code", "iso_code", "german", "family"]


def normalize_label(c: Column | str) -> Column:
    """Strip U+0000-U+0020 at both ends and lower-case."""
    return F.lower(strip_controls(c))


def normalize_hint(c: Column | str) -> Column:
    """Strip Unicode white space at both ends and lower-case."""
    return F.lower(strip_white_space(c))


def _split_items(c: Column) -> Column:
    items = F.transform(F.split(c, ":::"), lambda x: strip_controls(x))
    return F.coalesce(F.filter(items, lambda x: x != ""), empty_string_array())


def _literal_map(pairs: dict[str, object]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


@dataclass(frozen=True)
class LabelSpace:
    """Class index to code (index 0 is the sentinel) plus alias tables."""

    labels: tuple[str, ...]
    wiki_codes: tuple[str | None, ...]
    english: tuple[str | None, ...]

    @classmethod
    def from_catalog(cls, catalog: DataFrame, sentinel: str = SENTINEL) -> "LabelSpace":
        rows = (
            catalog.select(
                strip_controls("label").alias("label"),
                blank_to_null(strip_controls("wiki_code")).alias("wiki_code"),
                blank_to_null(strip_controls("english")).alias("english"),
            )
            .where(F.col("label") != "")
            .collect()
        )
        rows = sorted(rows, key=lambda r: r["label"])
        return cls(
            labels=(sentinel, *[r["label"] for r in rows]),
            wiki_codes=(None, *[r["wiki_code"] for r in rows]),
            english=(None, *[r["english"] for r in rows]),
        )

    @classmethod
    def from_labels(cls, labels: list[str]) -> "LabelSpace":
        """A label space from a stored list whose index 0 is the sentinel."""
        return cls(tuple(labels), (None,) * len(labels), (None,) * len(labels))

    @property
    def sentinel(self) -> str:
        return self.labels[0]

    @property
    def size(self) -> int:
        """Number of classes, the sentinel included."""
        return len(self.labels)

    @cached_property
    def _normalized(self) -> list[str]:
        return [x.lower() for x in self.labels[1:]]

    # -- encode and decode -------------------------------------------------
    def encode(self, c: Column | str) -> Column:
        """Class index of a raw label: 0 when it is no catalog code.  Case and
        surrounding blanks, tabs and line breaks do not matter; aliases are
        not resolved."""
        pos = F.array_position(F.lit(self._normalized), normalize_label(c)).cast("int")
        return F.coalesce(pos, F.lit(0))

    def decode(self, index: Column | str) -> Column:
        """Code of a class index; anything outside 1..N or null gives the sentinel."""
        i = F.col(index) if isinstance(index, str) else index
        code = F.get(F.lit(list(self.labels)), i.try_cast("int"))
        return F.when(i.try_cast("int") > 0, F.coalesce(code, F.lit(self.sentinel))).otherwise(
            F.lit(self.sentinel)
        )

    def fold_unsupported(self, c: Column | str) -> Column:
        """The label exactly as written when it is a catalog code, else the sentinel."""
        col = F.col(c) if isinstance(c, str) else c
        return F.when(self.encode(col) > 0, col).otherwise(F.lit(self.sentinel))

    # -- aliases -----------------------------------------------------------
    @cached_property
    def _alias_map(self) -> dict[str, str]:
        by_code = {lab.lower(): lab for lab in self.labels[1:]}
        for lab, wiki in zip(self.labels[1:], self.wiki_codes[1:]):
            if wiki and wiki.lower() not in by_code:
                by_code[wiki.lower()] = lab
        return by_code

    def resolve(self, c: Column | str) -> Column:
        """Catalog code for a label written as a code or a short alias, else the sentinel."""
        found = F.element_at(_literal_map(self._alias_map), normalize_label(c))
        return F.coalesce(found, F.lit(self.sentinel))

    def resolve_index(self, c: Column | str) -> Column:
        return self.encode(self.resolve(c))

    @cached_property
    def _english_map(self) -> dict[str, str]:
        out: dict[str, str] = {}
        for lab, name in zip(self.labels[1:], self.english[1:]):
            if name and name.strip().lower() not in out:
                out[name.strip().lower()] = lab
        return out

    def resolve_hint(self, c: Column | str) -> Column:
        """Catalog code for a free-form language hint, or null.

        Tries the whole hint as a code or alias, then its part before the
        first '-' or '_' (locales such as ``en-US``), then the English name."""
        h = normalize_hint(c)
        codes = _literal_map(self._alias_map)
        base = F.regexp_extract(h, r"^([^-_]*)", 1)
        return F.coalesce(
            F.element_at(codes, h),
            F.element_at(codes, base),
            F.element_at(_literal_map(self._english_map), h),
        )


def parse_catalog(catalog: DataFrame, space: LabelSpace | None = None) -> DataFrame:
    """Clean catalog dimension: stripped values, nulls for blanks, list
    columns and class indices."""
    space = space or LabelSpace.from_catalog(catalog)
    cleaned = {c: blank_to_null(strip_controls(c)) for c in CATALOG_TEXT_COLUMNS}
    return catalog.select(
        F.array_position(F.lit(list(space.labels[1:])), strip_controls("label"))
        .cast("int")
        .alias("class_index"),
        *[cleaned[c].alias(c) for c in CATALOG_TEXT_COLUMNS],
        _split_items(strip_controls("writing_system")).alias("writing_systems"),
        _split_items(strip_controls("synonyms")).alias("synonyms"),
    )
