"""Best-fit packing against a search through all open sequences."""

from __future__ import annotations

import random
from collections import defaultdict

from pipecast.llm.sequence_packing import pack_apart, pack_documents, place, same_text


def slow_rooms(pieces, capacity):
    opened = []
    for size, keys in sorted(pieces, key=lambda p: -p[0]):
        fits = [s for s in opened if s[0] >= size and not any(k is not None and k in held for k, held in zip(keys, s[1]))]
        best = min(fits, key=lambda s: s[0], default=None)
        if best is None:
            opened.append(best := [capacity, [set() for _ in keys]])
        best[0] -= size
        for k, held in zip(keys, best[1]):
            held.add(k)
    return sorted(s[0] for s in opened)


def test_place_fits_tightest_compatible():
    rng = random.Random(4)
    for capacity in (10, 100):
        # Without conflicts the rooms left are those of any best fit.
        pieces = [(rng.randrange(1, capacity + 1), []) for _ in range(300)]
        rooms = defaultdict(lambda: capacity)
        for (size, _), (sequence, *_) in zip(pieces, place(pieces, capacity)):
            rooms[sequence] -= size
        assert sorted(rooms.values()) == slow_rooms(pieces, capacity)
        pieces = [(rng.randrange(1, capacity + 1), [rng.choice("aaabcdef"), rng.choice([None, 1, 2, 3])]) for _ in range(300)]
        placed, held = place(pieces, capacity), defaultdict(list)
        for piece, (sequence, _, start) in zip(pieces, placed):
            held[sequence].append((start, *piece))
        for content in held.values():
            content.sort()
            assert [c[0] for c in content] == [sum(c[1] for c in content[:k]) for k in range(len(content))]
            assert sum(c[1] for c in content) <= capacity
            for values in zip(*(c[2] for c in content)):
                known = [v for v in values if v is not None]
                assert len(known) == len(set(known))
        assert abs(len(held) - len(slow_rooms(pieces, capacity))) <= 3


def test_documents_come_back_whole(spark):
    rng = random.Random(1)
    rows = [(k, "".join(rng.choices("ab é\n", k=rng.choice([1, 20, 90, 333]))), rng.choice(["hot", "hot", "b", None]), 0) for k in range(200)]
    rows += [(900, None, "b", 0), (901, "", "b", 0), (None, "no id", None, 0), (902, "Twice", "c", 0), (902, "Twice", "c", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    got = pack_documents(table, ["source", same_text()], capacity=100, shard_rows=40).collect()
    texts, sequences = defaultdict(list), defaultdict(int)
    for r in sorted(got, key=lambda r: r.doc_start):
        texts[r.doc_id].append(r.text)
        sequences[r.sequence_id] += len(r.text)
    assert {d: "".join(t) for d, t in texts.items()} == {**{d: t for d, t, *_ in rows if t}, 902: "TwiceTwice"}
    assert max(sequences.values()) <= 100
    assert pack_documents(table.limit(0), ["source"]).collect() == []


def test_near_copies_are_kept_apart(spark):
    rng = random.Random(2)
    text = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(400))
    rows = [(k, f"{text} end{k}", f"source {k}") for k in range(4)] + [(9, "another text", "source 9")]
    got = pack_apart(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len({r.sequence_id for r in got if r.doc_id < 9}) == 4 and len(got) == 5
