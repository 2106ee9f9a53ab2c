"""Token ids by ranks against the tiktoken library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pipecast.llm import ranked_bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), ranked_bpe.RANK_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no rank file")


@pytest.fixture(scope="module")
def file():
    with open(PATH, "rb") as opened:
        return opened.read()


@pytest.fixture(scope="module")
def both(file):
    ranks = ranked_bpe.read_ranks(file)
    return ranked_bpe.RankedCodec(ranks), tiktoken.Encoding("own", pat_str=ranked_bpe.WORD, mergeable_ranks=ranks, special_tokens={})


PARTS = ["'s", "'re", "'", " ", "  ", "\n", "\t", "　", "\x1c", "\x85", "the", "théâtre", "日本語", "١٢", "12", "😀", "é",
         "<|endoftext|>", "!?", "A", "\x00", "½", "_", " singing", "aaaa", "abab"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(alphabet="abeé日 \n", max_size=9), st.text(max_size=4)), max_size=14))
def test_ids_match_the_library(both, parts):
    codec, library = both
    text = "".join(parts)
    ids = codec.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert codec.decode(ids).decode() == text


def test_long_words_and_texts(both, monkeypatch):
    monkeypatch.setattr(ranked_bpe, "CHUNK_CHARS", 50)
    codec, library = both
    for text in ("ab" * 20_000 + "x", "é" * 5_001, " " * 999 + "a", "so it goes on, and on; then\nends. " * 300):
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids).decode() == text


def test_forgotten_words_are_merged_again(both, monkeypatch):
    monkeypatch.setattr(ranked_bpe, "REMEMBERED", 3)
    codec, library = ranked_bpe.RankedCodec(both[0].ranks), both[1]
    text = "onesen erblest it hein ti inenan onesen erblest it hein"
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text)
    assert len(codec) <= 3


def test_tables(spark, both, file):
    rows = [(1, "a", "then erblest"), (1, "a", "then erblest"), (2, None, None), (None, "b", "été"), (3, "c", "")]
    table = spark.createDataFrame(rows, "doc_id long, ids string, text string")
    library = both[1]
    expected = sorted((d or 0, library.encode_ordinary(t or "")) for d, _, t in rows)
    assert sorted((r.doc_id or 0, r.ids) for r in ranked_bpe.encode_by_ranks(table, file).collect()) == expected
    assert ranked_bpe.encode_by_ranks(table.limit(0), file).collect() == []
    sha = lambda data: hashlib.sha256(data).hexdigest()
    digests = {(r.doc_id or 0, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in ranked_bpe.ranked_digests(table, file).collect()}
    assert digests == {
        (d or 0, len(ids := library.encode_ordinary(t or "")), sha(np.array(ids, "<u4").tobytes()), sha((t or "").encode())) for d, _, t in rows
    }
