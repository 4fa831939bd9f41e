"""Encoding, token counts and packing against the tokenizers library."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carestar.llm.encoding import decode_ids, encode_texts, encoding_digests
from carestar.llm.packing import arrange, checksums, pack
from carestar.llm.token_counts import count_tokens

ODD = [None, "", " ", "  ", "a  b", "a\n\nb \n c", "it's 's ''s x'll", "aaaa" * 800, "<|endoftext|>", "x <|endoftext|>  y", "é'sé §'s",
       "　 x ", "日本語 テキスト 😀😀", "\x00\x01a", "1٣x½", "'d've", "word " * 20_000]


@pytest.fixture(scope="module")
def texts():
    chosen = random.Random(3)
    letters = [*"ab's trevlmd  \n\t12'é§ 　日.,-_<|", "<|endoftext|>"]
    return ODD + ["".join(chosen.choices(letters, k=chosen.randint(0, 40))) for _ in range(500)]


@pytest.fixture(scope="module")
def expected(texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_ids_equal_the_library_and_decode_to_the_text(documents, texts, expected, tokenizer):
    encoded = encode_texts(documents(enumerate(texts)), tokenizer)
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()} == expected
    assert {r.doc_id: r.text for r in decode_ids(encoded, tokenizer).collect()} == {i: t or "" for i, t in enumerate(texts)}
    for row in encoding_digests(documents(enumerate(texts)), tokenizer).collect():
        ids = np.array(expected[row.doc_id], "<u4").tobytes()
        assert row.n_tokens == len(expected[row.doc_id]) and row.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_counts_equal_the_library(documents, texts, expected, tokenizer):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(enumerate(texts)), tokenizer).collect()}
    assert found == {i: (len((t or "").encode()), len(expected[i])) for i, t in enumerate(texts)}


def test_empty_tables(documents, tokenizer):
    none = documents([])
    assert [f(none, tokenizer).count() for f in (encode_texts, encoding_digests, count_tokens, pack)] == [0] * 4


def test_packing_holds_every_id_once(documents, texts, expected, tokenizer):
    ids = {i: [*found, 1] for i, found in expected.items()}
    pieces = checksums(pack(documents(enumerate(texts)), tokenizer)).toPandas()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    for p in pieces.itertuples():
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4").tobytes())
    pieces = pieces.sort_values(["sequence_id", "offset"])
    filled = pieces.groupby("sequence_id").length
    assert (filled.cumsum() - pieces.length == pieces.offset).all()
    assert all(n == 2048 or n < 2048 and n & (n - 1) == 0 for n in filled.sum())


@pytest.mark.parametrize("lengths", [[1], [2048], [5000, 1, 1], [700] * 900, list(range(1, 3000))])
def test_sequences_have_no_padding(lengths):
    found = arrange(np.array(lengths))
    filled = np.bincount(found["sequence"], found["length"]).astype(int)
    assert np.bincount(found["document"], found["length"]).astype(int).tolist() == lengths
    assert all(n == 2048 or n & (n - 1) == 0 for n in filled.tolist())
