"""Spelling variants against a plain version that compares all words."""

import random
import re
import zlib
from collections import Counter

from carestar.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(rows, typo_every):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            if typo_every and mark % typo_every == 0:
                run = run[:mark % len(run)] + run[mark % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def made_up_rows():
    """Made-up texts: a few words, most of them right, some with one or two letters changed."""
    rng = random.Random(5)
    stems = ["aaaaaaa", "aaaaaaaa", "abababab", "Übermorgen", "été×÷élan", "necessary", "separate", "definitely", "government", "ÀÉÎabcdef",
             "environment", "internationalisation"]
    words = []
    for _ in range(9000):
        word = rng.choices(stems, [2 ** (i % 7) for i in range(len(stems))])[0]
        while rng.random() < 0.25:
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("aebé") + word[i:], word[:i] + rng.choice("aebé") + word[i + 1:]])
        words.append(word)
    texts = [" ".join(words[i:i + 90]) for i in range(0, len(words), 90)]
    return [*enumerate(texts), (500, None), (501, ""), (502, texts[0].upper()), (502, texts[0].upper()), (503, ("x" * 60_000 + " 12 necessary ") * 3)]


def test_variants_equal_a_plain_version(documents, monkeypatch):
    # Small shares and tiles, so that pairs meet across them.
    monkeypatch.setattr(spelling, "SHARE", 40)
    monkeypatch.setattr(spelling, "TILE", 90)
    monkeypatch.setattr(spelling, "QUERIES", 7)
    rows = made_up_rows()
    for typo_every in (None, 31):
        got = sorted(tuple(r) for r in spelling.spelling_variants(documents(rows), typo_every=typo_every).collect())
        want = plain_variants(rows, typo_every)
        assert got == want
        assert sum(r[1] is not None for r in want) > 20 and any(r[1] != r[2] and r[1] for r in want)


def test_variants_of_an_empty_table(documents):
    assert spelling.spelling_variants(documents([])).count() == 0
