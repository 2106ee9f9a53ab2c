"""Licence notices in texts made up for the test."""

from __future__ import annotations

import random
import re

from pipecast.llm.license_paragraphs import NOTICES, find_licences

SCHEMA = "doc_id long, text string, kind string, label int"
CASES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "proprietary",
    "Licensed under the Quux Garden License, Version 7.": "unknown",
}


WRAPPED = {
    "Permission is hereby\ngranted, free of charge,\nto any person obtaining a\ncopy of this\nsoftware and more": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "MIT",
    "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions": "BSD",
    " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License": "GPL",
}


def test_families_and_unknown(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(2, 9))) for _ in range(400)]
    rows, truth = [], {}
    for k in range(300):
        lines = [" ".join(rng.choices(words, k=rng.randrange(3, 40))) for _ in range(4)]
        if k % 3 == 0:
            notice, kind = list(CASES.items())[k // 3 % len(CASES)]
            lines[2] = notice
            truth[k, 2] = kind
        rows.append((k, "\n".join(lines), "x", 1))
    for k, (notice, kind) in enumerate(WRAPPED.items(), 1000):
        rows.append((k, f"{' '.join(words[:9])}\n{notice}\n{' '.join(words[9:20])}", "x", 1))
        truth[k, 1] = kind
    rows += [(900, None, "x", 1), (901, " \n ", "x", 1), (None, "plain words", None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.paragraph): r.licence for r in find_licences(table).collect()}
    named = {k: v for k, v in found.items() if v != "unknown"}
    assert named == {k: v for k, v in truth.items() if v != "unknown"}
    assert set(found) <= set(truth)


def runs(text):
    words = [w.strip(".-") for w in re.findall(r"\w[\w.-]*", text.lower())]
    return {" ".join(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_similarity_against_plain_comparison(spark):
    rng = random.Random(4)
    lines, whole = [], set()
    for kind, texts in NOTICES.items():
        for text in texts:
            words = text.split()
            whole |= {len(lines)} if kind != "proprietary" else set()
            # The whole notice among other words, and with a word dropped, changed or put in.
            lines += [text, f"see below {text} and so on"]
            for new in ([], ["other"], [words[-1], "extra"]):
                at = rng.randrange(len(words))
                lines.append(" ".join([*words[:at], *new, *words[at + 1 :]]))
    # Ordinary lines to learn from.
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(2, 9))) for _ in range(400)]
    plain = ["\n".join(" ".join(rng.choices(words, k=rng.randrange(3, 30))) for _ in range(4)) for _ in range(200)]
    rows = [(k, f"first line\n{line}", "x", 1) for k, line in enumerate(lines)] + [(k, text, "x", 1) for k, text in enumerate(plain, 1_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [r for r in find_licences(table).collect() if r.licence not in ("unknown", "proprietary")]
    assert whole <= {r.doc_id for r in found}
    for r in found:
        assert abs(r.similarity - max(len(runs(t) & runs(lines[r.doc_id])) / len(runs(t)) for t in NOTICES[r.licence])) < 1e-9


def test_reserved_rights_beside_a_licence(spark):
    head = "Copyright (c) 2019, The Plover Authors. All rights reserved."
    notice = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following"
    table = spark.createDataFrame([(1, f"{head}\n\n{notice}", "x", 1), (2, f"words\n{head}", "x", 1), (3, "plain words\nand more", "x", 1)], SCHEMA)
    found = {(r.doc_id, r.paragraph): r.licence for r in find_licences(table).collect()}
    assert found == {(1, 0): "BSD", (1, 2): "BSD", (2, 1): "proprietary"}


def test_empty(spark):
    assert find_licences(spark.createDataFrame([], SCHEMA)).collect() == []
