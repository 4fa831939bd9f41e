import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows, with a further column."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "site", len(r[1] or ""), "x") for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build
