"""What filters remove, in every order, against plain counting over rows made
up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from bankmart.llm import filter_audit


def failed_letters(rows):
    out = []
    for i, text, _, _ in rows:
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        out.append("".join(f for f, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any((b or "") == text and j is not None and (i is None or j < i) for j, b, _, _ in rows)}.items() if fails))
    return out


def plain_audit(rows, labels):
    out, letters = Counter(), failed_letters(rows)
    for (i, _, lang, _), failed in zip(rows, letters):
        good, toxic = labels.get(i, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            first = min((order.index(f) for f in failed), default=9)
            for step, f in enumerate(order):
                removed = step == first
                for name, n in {"kept": step < first, "removed": removed, "redundant": f in failed and step > first,
                                "unique_fails": failed == f, "good_lost": removed and good == 1, "toxic_lost": removed and toxic == 1}.items():
                    out[lang or "", order, step + 1, name] += n
                if removed:
                    out[lang or "", f] += 1
    return {(part, order, step + 1): (*(out[part, order, step + 1, n] for n in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")),
                                      out[part, order[step]])
            for part in {r[2] or "" for r in rows} for order in map("".join, permutations("ABCDE")) for step in range(5)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(220))
    found = [None, "", " \n", "A", base, base + "x", base[:-1], base + " #", "w " * 300, "é B " * 201, "word " * 20_000, "AB", "ABC", "ABD"]
    out = [(i, rng.choice(found), rng.choice(["en", "de", None, ""]), "clash") for i in range(150)]
    # Rows without an id and repeated ids.
    return out + [(None, base, "en", ""), (None, base, "en", ""), (None, "only here", "fr", ""), (None, "only here", "fr", ""),
                  (3, "twice", "en", ""), (3, "twice", "de", ""), (2**60 + 1, "wide", "en", ""), (2**60, "wide", "en", "")]


@pytest.mark.parametrize("trie_bytes", [filter_audit.TRIE_BYTES, 500])
def test_audit_equals_plain_counting(spark, rows, monkeypatch, trie_bytes):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 150, 4)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(5)
    given = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    failures = filter_audit.filter_failures(docs)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_interactions(failures, given).collect()}
    assert got == plain_audit(rows, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.filter_failures(docs), labels).count() == 0


def test_tries_hold_every_text_once():
    rng = random.Random(5)
    given = {bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(500)}
    root = filter_audit.Node()
    for text in given:
        filter_audit.terminal(root, text).least = (False, 1)
    assert [t for t, _ in filter_audit.texts(root)] == sorted(given)
    starts = filter_audit.range_starts([(t, 1) for t in given], 8)
    assert len(starts) == 7 and starts == sorted(starts)
