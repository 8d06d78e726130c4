"""Token ids in binary files that are read one document at a time.

A file is a series of zstandard frames, each an unbroken document's ids as
little-endian 32-bit numbers, and a trailing seek table in a frame that
decoders skip.  The table names each document's key, compressed and full size
and checksum, so a reader finds a document by adding up sizes and decompresses
no other.  Any zstandard tool decompresses a whole file to the ids of its
documents, one after another.

Documents lie in ascending order of their keys.  The range of keys is cut at
quantiles, every part is sorted and written on its own, and a sum over the parts
gives each document's place among all ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from babeltide.llm.shared import stored
from babeltide.llm.text_blocks import IN_WORD, edges, map_blocks

#: Begins a frame that decoders skip; its size follows.
SKIPPED = 0x184D2A5E
#: The last bytes of every file.  Spark's text writer puts them there, as the end of its only line.
CLOSING = "seek end"
ENTRY = np.dtype([("key", "<i8"), ("known", "u1"), ("stored", "<u4"), ("n_ids", "<u4"), ("check", "<u4")])
FOOTER = np.dtype([("documents", "<u4"), ("start", "<i8")])


class WordIds:
    """Ids of many texts at once, for vocabularies whose white space carries no
    token.  The distinct words of a block are encoded together and kept, up to
    ``memo`` words."""

    def __init__(self, spec: str, memo: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps every core busy
        settings = json.loads(spec) | {"truncation": None, "padding": None}
        if not settings["model"]["end_of_word_suffix"]:
            raise ValueError("the vocabulary has no word ends")
        self.tokenizer = Tokenizer.from_str(json.dumps(settings))
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.most, self.memo = memo, {}

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes], together: int = 500) -> None:
        """Encode new words, ``together`` in one text with a special token between each two."""
        texts = [w.decode("utf-8", "replace") for w in words]
        if not self.special:
            self.memo.update(zip(words, [np.array(i, "<u4").tobytes() for i in self._encode(texts)]))
            return
        mark, mark_id = next(iter(self.special.items()))
        odd = [any(s in t for s in self.special) for t in texts]
        alone = self._encode([t for t, o in zip(texts, odd) if o])
        self.memo.update(zip([w for w, o in zip(words, odd) if o], [np.array(i, "<u4").tobytes() for i in alone]))
        words, texts = [w for w, o in zip(words, odd) if not o], [t for t, o in zip(texts, odd) if not o]
        joined = [mark.join(texts[i : i + together]) + mark for i in range(0, len(texts), together)]
        for i, found in enumerate(self._encode(joined)):
            ids = np.array(found, "<u4")
            ends = np.flatnonzero(ids == mark_id)
            packed, begins = ids.tobytes(), np.append(0, ends[:-1] + 1)
            spans = zip((begins * 4).tolist(), (ends * 4).tolist())
            self.memo.update(zip(words[i * together : (i + 1) * together], [packed[a:b] for a, b in spans]))

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and where each text's ids begin."""
        inside = IN_WORD[data]
        begins, ends = edges(inside, at)
        letters, offsets = data[inside], np.concatenate([[0], np.cumsum(ends - begins)])
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        distinct, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        new = [w for w in distinct if w not in self.memo]
        if len(self.memo) + len(new) > self.most:
            self.memo.clear()
            new = distinct
        self._learn(new)
        found = [self.memo[w] for w in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, first = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
        n = sizes[places]
        until = np.concatenate([[0], np.cumsum(n)])
        taken = ids[np.repeat(first[places] - until[:-1], n) + np.arange(until[-1])]
        return taken, until[np.searchsorted(begins, at)]


def frames(df: DataFrame, spec: str, end: int, bounds: list[int], key: str, text: str, level: int = 3) -> DataFrame:
    """``key, part, frame, n_ids, check``: each document's ids and ``end``, compressed;
    ``part`` counts the ``bounds`` that its key reaches."""

    def make():
        words, zstd = WordIds(spec), zstandard.ZstdCompressor(level=level, write_checksum=False)

        def work(own: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> list:
            ids, begins = words.encode(data, at)
            packed, close = ids.tobytes(), np.array([end], "<u4").tobytes()
            documents = [packed[a:b] + close for a, b in zip((begins[:-1] * 4).tolist(), (begins[1:] * 4).tolist())]
            keys = own.column("key")
            part = np.where(keys.is_null(), 0, np.searchsorted(bounds, keys.fill_null(0), "right"))
            checks = [xxhash.xxh64_intdigest(d) & 0xFFFFFFFF for d in documents]
            return [part, [zstd.compress(d) for d in documents], np.diff(begins) + 1, checks]

        return work

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return map_blocks(rows, "text", "part int, frame binary, n_ids long, check long", make)


def _file(entries: list[tuple], start: int) -> bytes:
    """A file without its closing bytes, which count as part of the skipped frame."""
    table = np.array([(k or 0, k is not None, len(f), n, c) for k, f, n, c in entries], ENTRY).tobytes()
    table += np.array([(len(entries), start)], FOOTER).tobytes()
    head = np.array([SKIPPED, len(table) + len(CLOSING)], "<u4").tobytes()
    return b"".join([*[f for _, f, _, _ in entries], head, table])


def write(
    df: DataFrame, folder: str, spec: str, end: int, key: str = "doc_id", text: str = "text",
    size: int = 8 << 20, rows: int = 5_000, parts: int = 10_000,
) -> None:
    """Encode every text and write the ids to new files in ``folder``.

    Keys are whole numbers.  Each document's ids are followed by ``end``; null and
    empty texts have no others.  Null keys come first, and repeated keys are
    written as often as they occur, in any order among themselves.  A file holds
    about ``size`` bytes, or one longer document.  Key ranges hold about ``rows``
    documents, or more if there would be over ``parts`` ranges.  Writing goes through
    Spark, so ``folder`` may be in any store, and a lost task leaves no file."""
    n = min(df.count() // rows + 1, parts)
    cuts = df.select(F.percentile_approx(F.col(key).cast("long"), [i / n for i in range(1, n)], 20 * n)).first()[0] if n > 1 else []
    made = stored(frames(df, spec, end, cuts or [], key, text), "token_frames")
    totals = dict(made.groupBy("part").agg(F.sum("n_ids")).collect())  # at most ``parts`` rows
    starts, total = {}, 0
    for part in sorted(totals):
        starts[part], total = total, total + totals[part]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, held, part, start, ids = [], 0, None, 0, 0
        give = lambda: pa.RecordBatch.from_arrays([pa.array([_file(entries, start)], pa.binary())], ["file"])
        for batch in batches:
            for of_part, *entry in zip(*[c.to_pylist() for c in batch.columns]):
                if entries and (of_part != part or held >= size):
                    yield give()
                    entries, held, start = [], 0, start + ids
                    ids = 0
                if of_part != part:
                    part, start = of_part, starts[of_part]
                entries.append(entry)
                held, ids = held + len(entry[1]), ids + entry[2]
        if entries:
            yield give()

    ordered = made.select("part", "key", "frame", "n_ids", "check").repartition("part").sortWithinPartitions("part", "key")
    files = ordered.mapInArrow(pack, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("lineSep", CLOSING).text(folder)


def seek_table(file: memoryview) -> tuple[np.ndarray, int]:
    """The entries of a file's documents, and how many ids lie in the files before it."""
    if bytes(file[-len(CLOSING) :]) != CLOSING.encode():
        raise ValueError("the file has no seek table")
    until = len(file) - len(CLOSING) - FOOTER.itemsize
    footer = np.frombuffer(file, FOOTER, 1, until)[0]
    n = int(footer["documents"])
    return np.frombuffer(file, ENTRY, n, until - n * ENTRY.itemsize), int(footer["start"])


def read(spark: SparkSession, folder: str, keys: list[int] | None = None) -> DataFrame:
    """``key, start, ids``: the documents in ``folder``, or only those with the
    given ``keys``; no other is decompressed.  ``start`` is the number of ids before
    a document, and ``ids`` its own as little-endian 32-bit numbers.  An altered
    document raises an error."""
    wanted = None if keys is None else np.array(keys, np.int64)

    def documents(file: memoryview) -> Iterator[tuple]:
        table, start = seek_table(file)
        zstd = zstandard.ZstdDecompressor()
        at = np.cumsum(table["stored"], dtype=np.int64) - table["stored"]
        starts = start + np.cumsum(table["n_ids"], dtype=np.int64) - table["n_ids"]
        chosen = range(len(table)) if wanted is None else np.flatnonzero(np.isin(table["key"], wanted) & (table["known"] == 1))
        for i in chosen:
            entry = table[i]
            ids = zstd.decompress(file[at[i] : at[i] + int(entry["stored"])], max_output_size=int(entry["n_ids"]) * 4)
            if len(ids) != int(entry["n_ids"]) * 4 or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["check"]:
                raise ValueError(f"document {entry['key']} was altered")
            yield int(entry["key"]) if entry["known"] else None, int(starts[i]), ids

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.binary()]
        give = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["key", "start", "ids"])
        for batch in batches:
            for file in batch.column(0):
                rows, held = [], 0
                for row in documents(memoryview(file.as_buffer())):
                    rows.append(row)
                    held += len(row[2])
                    if held >= 8 << 20:
                        yield give(rows)
                        rows, held = [], 0
                if rows:
                    yield give(rows)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(unpack, "key long, start long, ids binary")
