"""Document counts against plain loops, in texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from pipecast.llm.rule_cascade import RULES, judge_documents


def slow(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(spark):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, "  \x85 \x1c é\n\né\né", "A line.\r\nA line.\r\n"]
    for _ in range(150):
        words = [rng.choice("abcdefg") * rng.randrange(1, 9) for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t", " # ", " | "] if rng.random() < 0.3 else " ") for w in words) + rng.choice(["", "!!!"]))
    rows = [(k, t, 0) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame([*rows, (None, "x", 0)], "doc_id long, text string, n_words int")).collect()}
    assert len(got) == len(rows) + 1
    for k, text, _ in rows:
        r = got[k]
        expected = slow(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.kept and r.base_failed)


def test_rules_reject(spark):
    words = "These plain words make up an ordinary line about nothing in particular today"
    texts = [words, words.replace(" ", " # "), words.upper(), words.replace(" ", "! "), words.replace(" ", " 1234567 ")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in judge_documents(table).collect() if r.kept} == {0}
    assert all(r.kept for r in judge_documents(table, rules={}).collect())
    assert judge_documents(table.limit(0), RULES).collect() == []
