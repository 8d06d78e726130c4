"""BPE encoding and decoding of whole texts.

For vocabularies with word ends, whose white space carries no token.  A text
is cut at white space; each distinct word is encoded once per worker and kept
in a bounded memo.  Long unsplit stretches are encoded by tree concatenation:
their parts are encoded side by side as one batch and then joined in pairs.
At each join a growing window of tokens is encoded anew until it agrees with
both sides.  A sequence of tokens is the right encoding exactly when every two
neighbours are, so agreement of the window's ends is proof, not a guess.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Below this character, Unicode normalisation changes nothing and lower-casing
#: looks at single characters only.
PLAIN = "ɐ"


def packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class Codec:
    """Encodes and decodes like the tokenizer described by ``spec``, the text
    of a tokenizer file.  Stretches of over ``part`` characters are encoded in
    parts; ``memo`` bounds the words kept."""

    def __init__(self, spec: str, part: int = 32, memo: int = 700_000):
        settings = json.loads(spec)
        bare = settings | {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": [], "truncation": None, "padding": None}
        self.end = settings["model"]["end_of_word_suffix"]
        if not self.end:
            raise ValueError("the vocabulary has no word ends")
        self.whole = Tokenizer.from_str(json.dumps(settings | {"truncation": None, "padding": None}))
        self.closed = Tokenizer.from_str(json.dumps(bare))
        self.open = Tokenizer.from_str(json.dumps(bare | {"model": bare["model"] | {"end_of_word_suffix": None}}))
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]) or "(?!)").search
        self.tokens = [self.whole.id_to_token(i) for i in range(self.whole.get_vocab_size())]
        self.part, self.most, self.memo = part, memo, {}

    def _encode(self, tokens: list[int]) -> list[int]:
        """The encoding of what ``tokens`` spell."""
        text = "".join(self.tokens[t] for t in tokens)
        if text.endswith(self.end):
            return self.closed.encode(text[: -len(self.end)], add_special_tokens=False).ids
        return self.open.encode(text, add_special_tokens=False).ids

    def _agree(self, a: int, b: int) -> bool:
        return self._encode([a, b]) == [a, b]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        before = after = 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            rest_l, rest_r = left[: len(left) - before], right[after:]
            window = self._encode(left[len(left) - before :] + right[:after])
            fits_l = not rest_l or self._agree(rest_l[-1], window[0])
            fits_r = not rest_r or self._agree(window[-1], rest_r[0])
            if fits_l and fits_r:
                return rest_l + window + rest_r
            before, after = before * (1 if fits_l else 2), after * (1 if fits_r else 2)

    def stretch(self, text: str) -> list[int]:
        """Ids of an unsplit stretch, given in the vocabulary's byte letters."""
        parts = [text[i : i + self.part] for i in range(0, len(text), self.part)]
        sides = [e.ids for e in self.open.encode_batch_fast(parts[:-1], add_special_tokens=False)]
        sides.append(self.closed.encode(parts[-1], add_special_tokens=False).ids)
        while len(sides) > 1:
            pairs = [self._join(sides[i], sides[i + 1]) for i in range(0, len(sides) - 1, 2)]
            sides = pairs + sides[2 * len(pairs) :]
        return sides[0]

    def _pieces(self, text: str) -> list[str]:
        """The stretches of a word that the vocabulary sees as units, in its byte
        letters where these differ from the text."""
        if not text.isascii() and max(text) >= PLAIN:
            return [m for m, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(text))]
        text = text.lower()
        pieces = [text] if text.isalpha() else self.split.findall(text)
        if text.isascii():
            return pieces
        return ["".join(m for m, _ in self.bytes.pre_tokenize_str(p)) for p in pieces]

    def _learn(self, words: list[bytes]) -> None:
        """Add the encodings of new words to the memo."""
        pieces, sizes, plain = [], [], []
        for word in words:
            text = word.decode("utf-8")
            whole = len(text) <= self.part
            if self.special(text) or (whole and not text.isascii() and max(text) >= PLAIN):
                self.memo[word] = packed(self.whole.encode(text, add_special_tokens=False).ids)
                continue
            found = self._pieces(text)
            plain.append(word)
            sizes.append(len(found))
            pieces += found
        short = iter(self.closed.encode_batch_fast([p for p in pieces if len(p) <= self.part], add_special_tokens=False))
        ids = iter([next(short).ids if len(p) <= self.part else self.stretch(p) for p in pieces])
        for word, n in zip(plain, sizes):
            self.memo[word] = packed(next(ids) if n == 1 else chain.from_iterable(islice(ids, n)))

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a text in UTF-8, as little-endian 32-bit numbers; none for null."""
        words = (text or b"").split()
        new = [w for w in dict.fromkeys(words) if w not in self.memo]
        if new:
            if len(self.memo) + len(new) > self.most:
                self.memo.clear()
                new = list(dict.fromkeys(words))
            self._learn(new)
        return b"".join(map(self.memo.__getitem__, words))

    def decode(self, ids: bytes | list[int]) -> str:
        """Text of ids; the tokens' own strings, a blank between each two."""
        numbers = np.frombuffer(ids, "<u4").tolist() if isinstance(ids, bytes) else ids
        return " ".join(map(self.tokens.__getitem__, numbers))


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    """One codec per worker process, kept between tasks.  Spark already keeps
    every core busy, so the tokenizer starts no threads of its own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(spec)


def _map(df: DataFrame, spec: str, column: str, kind: str, schema: str, row) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec)
        for part in parts:
            found = [row(own, x.as_py()) for x in part.column(part.num_columns - 1)]
            made = [pa.array(list(c), t) for c, t in zip(zip(*found), types)] if found else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names)

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    new = StructType.fromDDL(schema)
    types = [to_arrow_type(f.dataType) for f in new]
    kept = df.select(*[c for c in df.columns if c != column])
    names = [*kept.columns, *new.names]
    rows = df.select(*kept.columns, F.col(column).cast(kind).alias(column))
    return rows.mapInArrow(batches, StructType([*kept.schema, *new]))


def encode(df: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids`` for every row; null and empty texts have no ids.  Repeated
    rows are encoded each, and texts of any length whole."""
    row = lambda own, x: (np.frombuffer(own.encode(x), "<u4").astype("i4"),)
    return _map(df.select(key, text), spec, text, "binary", "ids array<int>", row)


def decode(df: DataFrame, spec: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key, decoded`` for every row; null ids decode to an empty text."""
    return _map(df.select(key, ids), spec, ids, "array<int>", "decoded string", lambda own, x: (own.decode(x or []),))


def round_trip(df: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, ids_sha256, decoded_sha256``: encode each text, decode
    the ids and keep digests of both, in one pass over the texts."""

    def row(own: Codec, x: bytes | None) -> tuple[int, str, str]:
        ids = own.encode(x)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()

    return _map(df.select(key, text), spec, text, "binary", "n_tokens long, ids_sha256 string, decoded_sha256 string", row)
