"""Spellings of made-up client names, against comparing every pair of them."""

from __future__ import annotations

import random
import re
import unicodedata

from pipecast.operators.spellings import LONGEST_CUT, SHORTEST, spelling_groups


def plain(name):
    letters = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    return " ".join(re.findall(r"[^\W_]+", letters))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def groups_by_pairs(names):
    forms = [(name, plain(name)) for name in names]
    label = {name: name for name in names}
    digits = lambda text: re.sub(r"\D", "", text)
    match = lambda a, b: a == b or min(len(a), len(b)) >= SHORTEST and digits(a) == digits(b) and edits(a, b) <= 2
    links = [(x, y) for k, (x, a) in enumerate(forms) for y, b in forms[:k] if abs(len(a) - len(b)) <= 2 and match(a, b)]
    changed = True
    while changed:
        changed = False
        for x, y in links:
            low = min(label[x], label[y])
            changed |= (label[x], label[y]) != (low, low)
            label[x] = label[y] = low
    return label


def misspelt(rng, name):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(name))
        name = name[:at] + rng.choice(["", rng.choice("abcé 1"), name[at] + rng.choice("xyz")]) + name[at + 1 :]
    return name


def test_against_all_pairs(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abdeilmnorst", k=n)).title()
    bases = [f"{word(6)} {word(rng.randrange(3, 9))} {rng.choice(['S.A. de C.V.', 'Inc.', '7', ''])}" for _ in range(40)]
    # Some about as long as the longest form that is cut, and much longer ones.
    bases += [word(n) for n in (3, 5, 8, LONGEST_CUT - 1, LONGEST_CUT + 1, LONGEST_CUT + 2, 90, 200)] + ["ENERGÍA del Norte", "Energia, del norte", "OPP-0050001 Line", "OPP-0050002 Line"]
    names = sorted({misspelt(rng, base) for base in bases for _ in range(6)} | set(bases) | {"!!", ""})
    rows = {name: rng.randrange(1, 9) for name in names}
    expected = {}
    label = groups_by_pairs(names)
    for name in names:
        own = [n for n in names if label[n] == label[name]]
        expected[name] = (min(own, key=lambda n: (-rows[n], n.encode())), len(own), sum(rows[n] for n in own))
    got = spelling_groups(spark.createDataFrame(list(rows.items()), "client_name string, n long")).collect()
    assert len(got) == len(names)
    assert {r.client_name: tuple(r)[1:] for r in got} == expected


def test_planted_misspellings(spark, small_dir):
    from pipecast.plans.history import client_spellings

    got = {r.client_name: r for r in client_spellings(spark, small_dir).collect()}
    assert len(got) == spark.read.parquet(f"{small_dir}/client_history.parquet").select("client_name").distinct().count()
    assert all(got[r.group_name].group_name == r.group_name for r in got.values())


def test_empty(spark):
    assert spelling_groups(spark.createDataFrame([], "client_name string, n long")).collect() == []
