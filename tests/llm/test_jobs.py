"""Every job on a small table folder, made up for the tests, against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from babeltide.llm import jobs

WORDS = "the of and river stone cloud lantern harbour quiet amber meadow seven winter paper signal copper".split()
ODD = [None, "", " \n", "one", "one two", "a b c d e a b c d e f", "x\ny\nx\n\nx", "# $ %", "É'll ﬁ 漢字 😀", "x" * 3000, "under the MIT license",
       "Under THE mit, license: apache license version 2 cc-by-nc", "z " * 5000]
INK = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = [" ".join(rng.choice(WORDS) + rng.choice(["", "s", "."]) for _ in range(rng.randint(5, 90))) for _ in range(90)]
    near = [t + " end" for t in made[:12]]
    return dict(enumerate(made + near + made[20:30] + ODD))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(3)
    docs = [(k, t, "en", ["web", "news", None][k % 3]) for k, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, k % 2, int(k % 4 == 0)) for k in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = np.repeat(rng.normal(size=(20, 32)), 4, axis=0) + 0.2 * rng.normal(size=(80, 32))
    spark.createDataFrame([(i, v.tolist(), i % 2) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int").write.parquet(
        f"{path}/embeddings.parquet"
    )
    return path


def found(df):
    return {r[0]: r for r in df.collect()}


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(keys, linked):
    """The smallest key that links reach from each key."""
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_counts_of_the_quality_rules(spark, folder, texts):
    rows = found(jobs.quality_by_adaptive_rules(spark, folder))
    assert rows.keys() == texts.keys()
    for k, t in texts.items():
        words, lines = INK.findall(t or ""), [x for x in (t or "").split("\n") if INK.search(x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated), failed)
        r = rows[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == expected
        assert r["kept"] == (not failed)  # nothing here is out of the ordinary


def test_the_mix_takes_about_its_targets(spark, folder, texts):
    rows = found(jobs.mix_by_source_weights(spark, folder))
    assert {k: r["size"] for k, r in rows.items()} == {k: len(INK.findall(t or "")) for k, t in texts.items()}
    for target, own in groupby(sorted(rows.values(), key=lambda r: r["target"]), key=lambda r: r["target"]):
        own = list(own)
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
        assert all(r["taken"] <= 3 * r["size"] for r in own)


def test_digests_of_ids_and_decoded_texts(spark, folder, texts):
    tokenizer = Tokenizer.from_str(jobs.vocabulary("word_bpe_49k.json"))
    for k, r in found(jobs.bpe_round_trip(spark, folder)).items():
        ids = tokenizer.encode(texts[k] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:4] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_fingerprints_and_their_groups(spark, folder, texts):
    prints = {}
    for k, t in texts.items():
        words = INK.findall(low(t))
        runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    rows = found(jobs.near_duplicates_by_simhash(spark, folder))
    assert {k: tuple(r)[1:3] for k, r in rows.items()} == {k: (f"{prints[k]:016x}", root[k]) for k in prints}


def test_groups_of_close_vectors(spark, folder):
    rows = {r["vec_id"]: r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    unit = {k: np.array(r["embedding"]) / np.linalg.norm(r["embedding"]) for k, r in rows.items()}
    linked = [(a, b) for a in unit for b in unit if a < b and rows[a]["label"] == rows[b]["label"] and unit[a] @ unit[b] >= 0.93]
    root, n = components(unit, linked), Counter(k for pair in linked for k in pair)
    assert len(linked) > 20
    assert {k: tuple(r)[1:] for k, r in found(jobs.near_duplicate_vectors(spark, folder)).items()} == {k: (n[k], root[k], root[k] == k) for k in unit}


def test_baseline_scores_of_the_language_model(spark, folder, texts):
    tokens = {k: [*INK.findall(low(t)), "\n"] for k, t in texts.items()}
    tested = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(w for k, ws in tokens.items() if not tested[k] for w in ws)
    n, v = sum(counts.values()), len(counts)
    for k, r in found(jobs.language_model_scores(spark, folder)).items():
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens[k])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (tested[k], len(tokens[k]), sum(w in counts for w in tokens[k]), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_licence_phrases(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for k, r in found(jobs.licence_notices(spark, folder)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(texts[k]))
        places = [(i, p) for p in phrases for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        labels = ",".join(sorted({phrases[p] for _, p in places}))
        assert tuple(r)[1:6] == (len(words), len(places), min(at, default=None), max(at, default=None), labels)
        assert set(labels.split(",")) <= {*r["labels"].split(","), ""}


@pytest.mark.parametrize("job, threshold", [(jobs.toxicity_by_ngrams, 0.7), (jobs.quality_by_compression, 0.5)])
def test_scores_of_classifiers(spark, folder, texts, job, threshold):
    rows = found(job(spark, folder))
    assert rows.keys() == texts.keys()
    for k, r in rows.items():
        assert r["held_out"] == (zlib.crc32(str(k).encode()) % 3 == 1) and 0 <= r["score"] <= 1
        assert r["predicted"] == int(r["score"] >= threshold)


def test_the_pipeline_from_documents_to_ids(spark, folder, texts):
    rows = corpus_pipeline.run(spark, folder).collect()
    keys = {r[0] for r in rows}
    assert keys < texts.keys() and len(keys) >= 60
    assert all(len(INK.findall(texts[k])) >= 10 for k in keys)
    assert len({texts[k] for k in keys}) == len(keys)  # no copies are left
    assert jobs.secret_findings(spark, folder).count() == 0
