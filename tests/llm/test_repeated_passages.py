"""Repeated passages, in texts made up for the test."""

from __future__ import annotations

import random

from pipecast.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, digest string, removed string, keeper int, of_doc long, repeated_units string"


def sentence(name: str, words: int) -> str:
    return " ".join(f"{name}{k}" for k in range(words)) + "."


def run(spark, rows, **options):
    table = spark.createDataFrame([(d, t, "d", "r", 1, 7, "u") for d, t in rows], SCHEMA)
    return remove_repeated_passages(table, **options).collect()


def test_later_copies_are_cut(spark):
    passage = f"{sentence('a', 30)} {sentence('b', 25)}"
    short = sentence("s", 9)
    texts = {
        1: f"{short} First own words. {passage}\nEnd one.",
        2: f"{short} Second own words here. {passage.upper()}\nEnd two.",
        3: f"{passage}\n\n{sentence('c', 60)}\n{sentence('c', 60)}",
        4: f"{short}\nOnly short phrases are shared.",
    }
    rows = {r.doc_id: r for r in run(spark, texts.items())}
    assert rows[1].text == texts[1] and rows[4].text == texts[4]
    assert rows[2].text == f"{short} Second own words here. End two."
    assert rows[3].text == f"\n{sentence('c', 60)}\n"
    for d, row in rows.items():
        kept, at = "", 0
        for a, b in row.removed:
            kept, at = kept + texts[d][at:a], b
        assert kept + texts[d][at:] == row.text
    assert rows[1].digest == "d" and rows[1].keeper == 1 and rows[2].of_doc == 7 and rows[2].repeated_units == "u"


def test_whole_lines(spark):
    line, short = sentence("l", 9), sentence("s", 7)
    texts = [f"Own words {k} here {line}\n{line}\n{short}\nMore of {k}" for k in range(30)]
    assert {r.text for r in run(spark, enumerate(texts))} == set(texts)
    got = {r.doc_id: r.text for r in run(spark, enumerate(texts), line_words=8)}
    # The first document keeps its line; behind other words the same words stay.
    assert got[0] == texts[0]
    assert all(got[k] == f"Own words {k} here {line}\n{short}\nMore of {k}" for k in range(1, 30))


def test_odd_rows(spark):
    long = sentence("x", 80)
    got = run(spark, [(1, long), (1, long), (None, long), (2, None), (3, ""), (4, long)])
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, long), (1, long), (1, long), (2, ""), (3, ""), (4, "")]
    assert run(spark, []) == []


def test_passages_within_sentences(spark):
    """Passages of 51 words that begin and end anywhere, in text without sentence ends too."""
    dice = random.Random(5)
    say = lambda n, mark="": " ".join(f"w{dice.randrange(10**6)}" + (mark if dice.random() < 0.1 else "") for _ in range(n))
    texts, passages = {}, {}
    for k in range(0, 120, 2):
        mark = "." if k % 4 else ""
        passages[k] = say(51, mark)
        for doc in (k, k + 1):
            texts[doc] = f"{say(dice.randrange(40), mark)} {passages[k]} {say(dice.randrange(40), mark)}"
    for row in run(spark, texts.items()):
        if row.doc_id % 2 == 0:
            assert row.text == texts[row.doc_id]
            continue
        shared = set(passages[row.doc_id - 1].split())
        left, before = row.text.split(), texts[row.doc_id].split()
        assert [w for w in left if w not in shared] == [w for w in before if w not in shared]
        assert len([w for w in left if w in shared]) < 16


def test_rows_of_one_id_with_different_texts(spark):
    long, other = sentence("x", 80), sentence("y", 90)
    got = run(spark, [(1, long), (2, long), (2, other)])
    assert sorted((r.doc_id, r.text) for r in got) == [(1, long), (2, ""), (2, other)]


def test_one_word_over_and_over(spark):
    got = {r.doc_id: r.text.split() for r in run(spark, [(1, "la " * 500), (2, "own " + "la " * 300)])}
    assert 0 < len(got[1]) < 100 and got[2][0] == "own" and len(got[2]) < 52
