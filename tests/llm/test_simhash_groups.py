"""Near-duplicate groups against a comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from pipecast.llm import simhash_groups as sg

SCHEMA = "doc_id long, text string, anchor string, fp string"


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def documents() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(10_000)}É" for _ in range(rng.choice([3, 30, 400]))]
        for copy in range(rng.choice([1, 2, 6])):
            varied = list(words)
            for _ in range(copy // 2):
                varied[rng.randrange(len(varied))] = f"X{rng.randrange(99)}"
            rows.append((100 - len(rows), " \n".join(varied), "a", None))
    return [*rows, (200, None, None, None), (201, "", None, None), (202, " \t ", None, None), (203, "One", None, None)]


def test_groups_match_all_pairs(spark):
    rows = documents()
    expected = {d: slow_fingerprint(t) for d, t, *_ in rows}
    groups = slow_groups(expected)
    for limit in (4_000, 2):
        got = sg.simhash_groups(spark.createDataFrame(rows, SCHEMA), group_homes=limit).collect()
        assert {r.doc_id: r.fingerprint for r in got} == {d: f"{p:016x}" for d, p in expected.items()}
        assert {r.doc_id: r.component_id for r in got} == groups
    assert len(set(groups.values())) < len(groups)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d e", "", ""), (1, "a b c d e", "", ""), (None, "a b c d e", "", ""), (2, "q", "", "")]
    got = sg.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 2)]
    assert sg.simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_values_up_to_four_bits_apart_share_a_home():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(5)):
            b ^= 1 << bit
        homes, visits = set(), set()
        for _, anchor, home in sg.anchors(np.array([a], np.uint64)):
            homes |= set(anchor[home].tolist())
        for _, anchor, _ in sg.anchors(np.array([b], np.uint64)):
            visits |= set(anchor.tolist())
        assert len(homes) == 3 and homes & visits
