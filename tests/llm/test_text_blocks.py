"""Operations on blocks of texts against plain Python, on rows made up for the tests."""

import hashlib
import io
import os
import random
import re
import zlib
from itertools import permutations

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from babeltide.llm import fill_in_middle, filter_audit, jobs, text_blocks, token_files

WORDS = "the The of river stone CLOUD lantern été 漢字 x don't #tag".split()
ODD = [
    None, "", " ", "\n\t ", "one", " one", "one ", "  two  words \n", "x" * 3000, "<P>", "a <S> b", "a<M", "<<P", "P> <S", "é", "😀 😀",
    "a\x85b c", "<|endoftext|> a<|startoftext|>b", "ends <P", "M> starts", "A B C",
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    made = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 90))) + rng.choice(["", " ", "\n"]) for _ in range(150)]
    texts = made + ODD + made[:9] + ["a b " * 40_000]
    found = [(i * 7 % 1000, t, rng.choice(["web", "web", "news", "", None])) for i, t in enumerate(texts)]
    return found + [found[3], found[3], (None, "no id", "web"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).cache()


@pytest.fixture(scope="module")
def tables(spark, docs, rows, tmp_path_factory):
    """The documents as a table folder, with labels for some of them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(k, k % 2, int(k % 5 == 0)) for k in sorted({r[0] for r in rows if r[0] is not None}) if k % 3]
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {k: (q, t) for k, q, t in labels}


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Pieces so small that texts and blocks span several."""
    monkeypatch.setattr(fill_in_middle, "PIECE", 1000)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(key, text):
    """The form, sizes and output of one text, worked out one step at a time."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_back(spark, tables, rows):
    found = jobs.fill_in_middle_round_trip(spark, tables[0])
    expected = [(k, *(x := rearranged(k, t))[:4], sha(x[4]), sha(t or "")) for k, t, _ in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert {r["form"] for r in found.collect()} == {"plain", "psm", "spm"}


def test_audit_equals_running_every_order(spark, tables, rows):
    labels = tables[1]
    smallest = {}
    for k, t, _ in rows:
        if k is not None:
            smallest[t or ""] = min(k, smallest.get(t or "", k))
    judged = []
    for k, t, source in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        first = smallest.get(t)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": first is not None and (k is None or k > first),
        }
        judged.append((source or "", fails, *labels.get(k, (0, 0))))
    expected, removals = {}, {}
    for part in {j[0] for j in judged}:
        own = [j for j in judged if j[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                lost = [j for j in left if j[1][f]]
                left = [j for j in left if not j[1][f]]
                alone = sum(j[1][f] and sum(j[1].values()) == 1 for j in own)
                expected[part, order, step] = [
                    len(left), len(lost), sum(j[1][f] for j in own) - len(lost), alone, sum(j[2] == 1 for j in lost), sum(j[3] == 1 for j in lost)
                ]
                removals[part, f] = removals.get((part, f), 0) + len(lost)
    found = {tuple(r)[:3]: list(r)[3:] for r in jobs.filter_interactions(spark, tables[0]).collect()}
    assert found == {(p, o, s): [*v, removals[p, o[s - 1]]] for (p, o, s), v in expected.items()}


@pytest.fixture(scope="module")
def spec():
    return jobs.vocabulary("word_bpe_49k.json")


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()


def test_token_files_hold_every_document_in_order(spark, tables, rows, spec):
    tokenizer = Tokenizer.from_str(spec)
    found = [tuple(r) for r in jobs.token_file_contents(spark, tables[0]).collect()]
    expected = [(k, len(x := ids_of(tokenizer, t)) // 4, zlib.crc32(x)) for k, t, _ in rows]
    assert sorted([(k, n, c) for k, _, n, c in found], key=repr) == sorted(expected, key=repr)
    in_order = sorted(found, key=lambda r: r[1])
    assert [r[1] for r in in_order] == [sum(r[2] for r in in_order[:i]) for i in range(len(in_order))]
    keys = [r[0] for r in in_order]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))


def test_token_files_are_read_by_document_and_by_any_decoder(spark, docs, rows, spec, tmp_path):
    folder, tokenizer = str(tmp_path / "ids"), Tokenizer.from_str(spec)
    token_files.write(docs, folder, spec, end=1, rows=40, size=3000)
    files = [tmp_path / "ids" / f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) > 5
    whole = token_files.read(spark, folder)
    some = token_files.read(spark, folder, keys=[7, 14, 5])
    assert {r["key"] for r in some.collect()} == {7, 14}
    assert sorted(some.collect()) == sorted(whole.where("key in (7, 14)").collect())
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read_bytes()), read_across_frames=True).read() for f in files)
    assert len(plain) == sum(len(ids_of(tokenizer, t)) for _, t, _ in rows)

    # one document is altered on purpose; only who asks for it notices
    file = files[0].read_bytes()
    table, _ = token_files.seek_table(memoryview(file))
    end = int(table["stored"][0])
    (tmp_path / "altered").mkdir()
    (tmp_path / "altered" / "part-0").write_bytes(zstandard.compress(b"\x02\0\0\0" * int(table["n_ids"][0]))[:end].ljust(end, b"\0") + file[end:])
    known = [int(k) for k in table["key"][1:] if k != table["key"][0]]
    assert token_files.read(spark, str(tmp_path / "altered"), keys=known[:1]).count() >= 1
    with pytest.raises(PythonException):
        token_files.read(spark, str(tmp_path / "altered")).count()


def test_empty_tables_and_clashing_names(spark, docs, spec, tmp_path):
    clash = docs.withColumns({c: F.lit(1) for c in ["key", "draws", "form", "n", "part", "digest", "file"]})
    for i, (df, n) in enumerate(((docs.limit(0), 0), (clash, docs.count()))):
        assert fill_in_middle.restored(fill_in_middle.arranged(df)).count() == n
        assert filter_audit.measured(df.select("doc_id", "text")).count() == n
        token_files.write(df, str(tmp_path / str(i)), spec, end=1)
        assert token_files.read(spark, str(tmp_path / str(i))).count() == n


def test_blocks_cover_every_row():
    import pyarrow as pa

    texts = [b"abc", b"", b"defgh" * 10, b"", b"i"]
    found = [(r, data.tobytes(), at.tolist()) for r, data, at in text_blocks.blocks(pa.array([b"skipped", *texts]).slice(1), most=8)]
    assert b"".join(d for _, d, _ in found) == b"".join(texts)
    assert [i for r, _, _ in found for i in range(r.start, r.stop)] == list(range(5))
