"""Removal of repeated passages against a plain version that looks every window up in a table."""

import random
import re

import pytest

from carestar.llm import passages


def plain_removal(rows, window):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    seen, out = set(), {}
    for i in sorted(split):
        words, gone = split[i], set()
        for k in range(len(words) - window + 1):
            own = tuple(words[k:k + window])
            if own in seen:
                gone |= set(range(k, k + window))
            seen.add(own)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def made_up_rows():
    """Made-up texts of few different words: random ones, copies, near copies and one passage that many share."""
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "bb", "é", "日本", "x-1", "the", "."])
    passage, base = [word() for _ in range(45)], [word() for _ in range(200)]
    texts = [None, "", " \n ", "one", " ".join(["same"] * 300), " ".join(passage)]
    for k in range(120):
        own = [word() for _ in range(rng.randrange(0, 90))]
        if k % 3 == 0:
            own[10:10] = passage
        if k % 4 == 1:
            own = list(base)
            own[rng.randrange(200)] = f"changed{k}"
        texts.append(rng.choice([" ", "  ", "\n", " \t"]).join(own) + rng.choice(["", "\r\n"]))
    texts += [texts[-1], "\x1c" + " ".join(base) + " ", " ".join(word() for _ in range(30_000))]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("common, compared", [(2_000, 8_000_000), (5, 3_000)])
def test_removal_equals_a_plain_version(spark, documents, monkeypatch, common, compared):
    # Small limits, so that common minimisers are dealt out and a key fills the buffer.
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "COMPARED_BYTES", compared)
    rows = made_up_rows()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"])
           for r in passages.remove_repeats(documents(rows).repartition(7)).collect()}
    want = plain_removal(rows, 20)
    assert [i for i in want if got[i] != want[i]] == [] and len(got) == len(rows)
    assert sum(n > 0 for _, n, _ in want.values()) > 40


def test_repeated_rows_and_missing_ids(documents):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (1, text), (1, text), (2, text), (2, "another text")]
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.remove_repeats(documents(rows)).collect())
    assert got == [(0, 0), (1, 50), (1, 50), (2, 0), (2, 50)]
    same = passages.remove_repeats(documents([(1, text), (1, text)])).collect()
    assert [r["n_removed"] for r in same] == [0, 0] and same[0]["text"] == text
    assert passages.remove_repeats(documents([])).count() == 0
