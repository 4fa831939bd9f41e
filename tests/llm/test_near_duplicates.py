"""SimHash groups, containment fingerprints and vector search against brute force."""

import hashlib
import random
import re

import numpy as np
import xxhash

from carestar.llm import simhash, vector_search
from carestar.llm.sketches import edit_stability
from carestar.llm.vector_search import search

WORDS = [f"w{i}" for i in range(300)]


def made_texts():
    """Made-up texts: unrelated ones, a chain of small edits, exact copies and odd ones."""
    chosen = random.Random(5)
    texts = [" ".join(chosen.choices(WORDS, k=chosen.randint(1, 200))) for _ in range(60)]
    words = chosen.choices(WORDS, k=400)
    for _ in range(25):
        words[chosen.randrange(400)] = "new"
        texts.append(" ".join(words))
    return [*texts, *texts[:5], None, "", " \t\n", "One\vTwo", "one two", "é É", "x " * 30_000]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(documents):
    texts = made_texts()
    codes = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, other in enumerate(codes) if (code ^ other).bit_count() <= 4) for code in codes]
    rows = documents(enumerate(texts))
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(rows).collect()}
    assert found == {i: (codes[i], group[i]) for i in range(len(texts))}
    kept = simhash.drop_near_duplicates(rows.unionAll(rows))
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_tiles_of_one_level_are_compared_with_each_other(documents, monkeypatch):
    rows = documents(enumerate(made_texts()))
    whole = sorted(map(tuple, simhash.near_duplicates(rows).collect()))
    monkeypatch.setattr(simhash, "TILE", 3)
    assert sorted(map(tuple, simhash.near_duplicates(rows).collect())) == whole


def test_rows_without_id_and_empty_table(documents):
    found = simhash.near_duplicates(documents([(None, "a b c d e"), (3, "a b c d e"), (None, "other words here")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3)]
    assert simhash.near_duplicates(documents([])).count() == 0 and simhash.drop_near_duplicates(documents([])).count() == 0


def test_edited_texts_and_likeness(documents):
    texts = [t or "" for t in made_texts()]
    found = {r.doc_id: r for r in edit_stability(documents(enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + texts[(i + 1) % len(texts)][:quarter]
        row = found[i]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.fingerprint == "") == (not text.split())
    assert found[0].fingerprint == found[85].fingerprint
    long = [r for r in found.values() if r.n_chars > 600 and r.doc_id < 60]
    assert abs(np.mean([r.near_edited for r in long]) - 0.75) < 0.1 and max(r.near_next for r in long[:-1]) < 0.2
    assert edit_stability(documents([])).count() == 0
    assert edit_stability(documents([(1, "a b"), (1, "a b"), (None, None)])).count() == 3


def test_search_equals_brute_force(spark):
    chosen = np.random.default_rng(2)
    vectors = [(int(i), chosen.normal(0, 0.2, 8).round(1).tolist()) for i in range(300)]
    vectors += [(20, vectors[20][1]), (40, vectors[3][1]), (None, [1.0] * 8)]
    broken = [(500, None), (520, []), (540, [None] * 8), (560, [float("nan")] * 8), (580, [float("inf")] * 8)]
    table = spark.createDataFrame(vectors + broken, "vec_id long, embedding array<float>")
    rows = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in vectors if i is not None]
    expected = []
    for place, (query, v) in enumerate(rows):
        if query % 20 == 0:
            others = sorted((-int(v @ w), i) for k, (i, w) in enumerate(rows) if k != place)[:20]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(others, 1)]
    assert sorted(map(tuple, search(table).collect())) == sorted(expected)
    assert search(table.limit(0)).count() == 0


def test_wide_vectors_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", 8 * 1536 * 70)
    monkeypatch.setattr(vector_search, "BUNDLE", 2)
    vectors = np.random.default_rng(5).normal(0, 0.2, (400, 1536)).astype(np.float32)
    table = spark.createDataFrame([(i // 2 * 20 if i % 2 else i * 20 + 1, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    ids = np.array([i // 2 * 20 if i % 2 else i * 20 + 1 for i in range(400)])
    values = np.floor(64 * vectors.astype(float)).astype(int)
    expected = []
    for place in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[place]
        best = sorted((-scores[k], ids[k]) for k in range(400) if k != place)[:20]
        expected += [(ids[place], rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, search(table).collect())) == sorted(expected)


def brute_sketch(text):
    words = text.lower().split()
    hashes = set()
    for i in range(max(1, len(words) - 4)) if words else ():
        code = 42
        for word in words[i:i + 5]:
            code = xxhash.xxh64_intdigest(word.encode(), seed=code)
        hashes.add(code >> 32)
    return {h for h in hashes if h < 2**31 or h == min(hashes)}


def test_fingerprints_and_likeness_equal_brute_force(documents):
    texts = [t or "" for t in made_texts()]
    share = lambda a, b: len(a & b) / len(a) if a else float(not b)
    for row in edit_stability(documents(enumerate(texts))).collect():
        text, following = texts[row.doc_id], texts[(row.doc_id + 1) % len(texts)]
        own, edited = brute_sketch(text), brute_sketch(text[:len(text) - len(text) // 4] + following[:len(text) // 4])
        assert row.fingerprint == "".join(f"{h:08x}" for h in sorted(own))
        assert row.edited_fingerprint == "".join(f"{h:08x}" for h in sorted(edited))
        assert row.near_edited == share(own, edited) and row.near_next == share(own, brute_sketch(following))


def test_likeness_of_short_texts(documents):
    chosen = random.Random(4)
    texts = [" ".join(str(chosen.randrange(10**5, 10**6)) for _ in range(60)) for _ in range(300)]
    # Of 56 runs of five words 41 survive the edit.
    alike = np.array([r.near_edited for r in edit_stability(documents(enumerate(texts))).collect()])
    assert np.abs(alike - 41 / 56).mean() < 0.08
