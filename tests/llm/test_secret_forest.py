"""Secret scans, with credentials and numbers made up for the test."""

from __future__ import annotations

import hashlib
import random

from pipecast.llm.secret_forest import find_secrets, redact_secrets

SCHEMA = "doc_id long, text string, source string, found_secrets string, of_doc int"


def rows() -> tuple[list[tuple], set[int]]:
    rng, out, secret = random.Random(3), [], set()
    for k in range(240):
        made_up = hashlib.sha1(str(k).encode()).hexdigest()
        number = "".join(rng.choices("0123456789", k=16))
        kind = k % 4
        text = ["the card {n} was used there", 'then token = "{h}" was set', "with password={h} in it", "mostly plain words only"][kind]
        out.append((k, text.format(n=number, h=made_up), "src/main", "v", 1))
        secret |= {k} if kind in (1, 2) else set()
    return out, secret


def test_secrets_are_told_from_numbers(spark):
    data, secret = rows()
    # Not labelled by any rule: a mixed value without a name.
    data.append((900, 'and so "9f8e7d6c5b4a39281706f5e4d3c2b1a0ffee1234" came', "src", "v", 1))
    table = spark.createDataFrame(data, SCHEMA)
    found = find_secrets(table).collect()
    assert {r.doc_id for r in found if r.is_secret and r.doc_id < 900} == secret
    texts = {r[0]: r[1] for r in data}
    assert all(texts[r.doc_id][r.start :].startswith(r.value) for r in found)
    clean = redact_secrets(table)
    assert clean.columns == table.columns
    for r in clean.collect():
        if r.doc_id < 900:
            assert ("[secret]" in r.text) == (r.doc_id in secret) and (r.doc_id in secret or r.text == texts[r.doc_id])


def test_odd_rows(spark):
    key = "AKIA" + "Q7" * 8
    data = [(1, f"é {key} {key}", None, "", 1), (1, f"é {key} {key}", None, "", 1), (None, key, None, "", 1), (2, None, None, "", 1), (3, "", None, "", 1)]
    table = spark.createDataFrame(data, SCHEMA)
    assert sorted((r.doc_id or 0, r.start) for r in find_secrets(table).collect()) == [(0, 0), (1, 2), (1, 2)]
    assert sorted((r.doc_id or 0, r.text or "") for r in redact_secrets(table).collect()) == [
        (0, "[secret]"), (1, "é [secret] [secret]"), (1, "é [secret] [secret]"), (2, ""), (3, "")]
    assert find_secrets(table.limit(0)).collect() == [] and redact_secrets(table.limit(0)).collect() == []


def test_harmless_values_stay_without_examples_of_secrets(spark):
    texts = ["the card 4929000011112222 was used", "in commit 0f1e2d3c4b5a69788796a5b4c3d2e1f000112233 it", "id 123e4567-e89b-12d3-a456-426614174000 here"]
    table = spark.createDataFrame([(k, t, "src", "", 1) for k, t in enumerate(texts)], SCHEMA)
    assert [r.text for r in redact_secrets(table).orderBy("doc_id").collect()] == texts


def test_assigned_values_of_any_form(spark):
    # The passwords are made up for the test.
    data = rows()[0]
    cases = {
        900: ('x password = "hunter2" and hunter2 or hunter22', "x password = \"[secret]\" and [secret] or hunter22"),
        901: ("password: 'correct horse!' ok", "password: '[secret]' ok"),
        902: ('passwd="open" opens the open door', 'passwd="[secret]" opens the open door'),
        903: ("credentials=a$b\\Ec%1, then", "credentials=[secret], then"),
        904: ("in commit 0f1e2d3c4b5a69788796a5b4c3d2e1f000112233 it", "in commit 0f1e2d3c4b5a69788796a5b4c3d2e1f000112233 it"),
    }
    table = spark.createDataFrame(data + [(k, text, "src/main", "", 1) for k, (text, _) in cases.items()], SCHEMA)
    got = {r.doc_id: r.text for r in redact_secrets(table).filter("doc_id >= 900").collect()}
    assert got == {k: clean for k, (_, clean) in cases.items()}
