"""Alignment of two tokenizers, and token ids of texts whose pieces share a hash code."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from carestar.llm import alignment
from carestar.llm.encoding import encode_texts
from carestar.llm.token_counts import count_tokens

# Made-up texts: plain, spaces, both kinds of line ends, other scripts, special strings, U+2581, and junk.
TEXTS = ["The cat sat on the mat.", "", None, " ", "  two  spaces\n\nlines\r\n\tend ", "naïve café — déjà vu ½", "日本語のテキスト и русский",
         "<|endoftext|> <s> </s> <unk>", "a▁b", "x\x00y", "aaaaaaaaaaaaaaaaaaaa" * 30, "The cat sat on the mat.", "é ﬁ 👩‍💻", "the " * 400]


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(texts, tokenizer, model):
    """Each text's groups and links, by comparing every byte range of one sequence with those of the other."""
    first = Tokenizer.from_file(tokenizer)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=model)
    letters = {chr(b): b for b in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters.values())}
    out = []
    for text in texts:
        spans = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            spelled = ([bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                       [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                        else second.id_to_piece(i).replace("▁", " ").encode() for i in b])
            if all(b"".join(s) == (" " + text).encode() for s in spelled):
                for ids, words in zip((a, b), spelled, strict=True):
                    ends = [sum(map(len, words[:k + 1])) for k in range(len(words))]
                    spans.append([(e - len(w), e, i) for e, w, i in zip(ends, words, ids, strict=True)])
        if not spans:
            out.append(("", 0, 0, []))
            continue
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans)
                  for low, high in zip([0, *cuts], cuts, strict=False)]
        out.append((";".join(groups), len(spans[0]), len(spans[1]), links))
    return out


def test_alignment_equals_a_plain_version(spark, documents, tokenizer, pieces):
    rows = documents(list(enumerate(TEXTS)))
    aligned = alignment.align_texts(rows.repartition(3), tokenizer, pieces).cache()
    got = {r["doc_id"]: r for r in alignment.score_links(aligned).collect()}
    want = plain_alignment(TEXTS, tokenizer, pieces)
    counts = Counter(link for *_, links in want for link in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    assert len(got) == len(TEXTS)
    for i, (groups, n_a, n_b, links) in enumerate(want):
        row = got[i]
        assert (row["groups"], row["n_a"], row["n_b"], row["n_links"]) == (groups, n_a, n_b, len(links)), TEXTS[i]
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["count_sum"] == sum(counts[x] for x in links)
        assert row["n_best"] == sum(counts[x] == best[x[1]] for x in links)
    assert any(g for g, *_ in want) and want[8][0] == ""


def test_alignment_of_an_empty_table(documents, tokenizer, pieces):
    assert alignment.score_links(alignment.align_texts(documents([]), tokenizer, pieces)).count() == 0


def test_pieces_with_one_hash_code_keep_their_own_ids(spark, documents, tokenizer):
    # The Thue-Morse sequence and its mirror image: different strings that a polynomial code can't tell apart.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    texts = [word, word.translate(str.maketrans("ab", "ba")), word[:512], word[512:], "plain words beside them"]
    library = Tokenizer.from_file(tokenizer)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    rows = documents(list(enumerate(texts))).coalesce(1)
    ids = {r["doc_id"]: r for r in encode_texts(rows, tokenizer).collect()}
    tokens = {r["doc_id"]: r["n_tokens"] for r in count_tokens(rows, tokenizer).collect()}
    for i, expected in enumerate(want):
        raw = bytes(ids[i]["ids"])
        assert [int.from_bytes(raw[k:k + 4], "little") for k in range(0, len(raw), 4)] == expected
        assert tokens[i] == len(expected)
