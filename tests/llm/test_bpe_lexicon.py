"""Token ids against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pipecast.llm import bpe_lexicon
from pipecast.llm.tokenized_documents import TOKENIZER_FILE, encode_documents, token_digests

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer file")


@pytest.fixture(scope="module")
def both():
    with open(PATH, encoding="utf-8") as file:
        merges = bpe_lexicon.Merges(file.read())
    words = [" the", "the", " then", "hen", "'s", " ", "\n", " été", "ing", " singing", "1", " 12", "..", " don"]
    lexicon = bpe_lexicon.compile_lexicon([w.encode() for w in words], merges)
    return bpe_lexicon.Codec(merges, lexicon), Tokenizer.from_file(PATH)


PARTS = ["'s", "'t", "'re", "'ll", "'", "''", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "the", "then", "é", "日本", "١٢", "12",
         "😀", "é", "<|endoftext|>", "<|endof", "!?", "ß", "A", "s", "re", "\x00", "�", "½", "_", " singing"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=4)), max_size=14))
def test_ids_match_the_library(both, parts):
    codec, library = both
    text = "".join(parts)
    (ids,) = codec.encode([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False) == text


def test_long_and_many_texts(both, monkeypatch):
    monkeypatch.setattr(bpe_lexicon, "CHUNK_CHARS", 50)
    codec, library = both
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.choice([0, 3, 300]))) for _ in range(60)]
    texts += ["x" * 5000, " " * 999, ""]
    assert [x.tolist() for x in codec.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_tables(spark):
    with open(PATH, encoding="utf-8") as file:
        rules = file.read()
    rows = [(1, "a", "then the then"), (1, "a", "then the then"), (2, None, None), (None, "b", "été")]
    table = spark.createDataFrame(rows, "doc_id long, ids string, text string").coalesce(1)
    library = Tokenizer.from_file(PATH)
    expected = sorted((d or 0, library.encode(t or "").ids) for d, _, t in rows)
    for words in (131_072, 2, 0):
        assert sorted((r.doc_id or 0, r.ids) for r in encode_documents(table, rules, words).collect()) == expected
    assert encode_documents(table.limit(0), rules).collect() == []
    assert [r.n_tokens for r in token_digests(table.filter("doc_id = 1"), rules).collect()] == [3, 3]
