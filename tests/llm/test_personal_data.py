"""The search for personal data against plain regular expressions and known disguises.  All addresses and numbers are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from panelrisk.llm.personal_data import find_personal_data, identifiers, mask_personal_data, plain_identifiers

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def checksum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def test_plain_identifiers_match_their_patterns():
    rng = random.Random(8)
    for _ in range(20000):
        text = "".join(rng.choice("a1.2@@+- 3.(9é_x0") for _ in range(rng.randint(1, 60)))
        want = []
        for kind, pattern in PATTERNS.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": max(map(int, re.findall("[0-9]+", m[0])), default=0) < 256, "card": 12 <= len(digits) <= 19 and checksum(digits) == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                    want.append((kind, *m.span()))
        assert sorted(plain_identifiers(text)) == sorted(want), text


@pytest.mark.parametrize(("text", "kind", "span"), [
    ("write to jo.doe (at) example (dot) com now", "email", "jo.doe (at) example (dot) com"),
    ("jо@exаmple.com", "email", "jо@exаmple.com"),  # Cyrillic o and a
    ("ask bo at acme dot org please", "email", "bo at acme dot org"),
    ("bo&#64;acme&#46;org", "email", "bo&#64;acme&#46;org"),
    ("x a​b@c.de", "email", "a​b@c.de"),
    ("no ４１１１ １１１１ １１１１ １１１１.", "card", "４１１１ １１１１ １１１１ １１１１"),
    ("is four" + " one" * 15 + " ok", "card", "four" + " one" * 15),
    ("at 10 dot 0 dot 0 dot 1", "ip", "10 dot 0 dot 0 dot 1"),
    ("is one nine two dot one dot two dot three!", "ip", "one nine two dot one dot two dot three"),
    ("call plus one five five five zero one zero zero one", "phone", "plus one five five five zero one zero zero one"),
    ("call plus 49 (30) 555 0100 44", "phone", "plus 49 (30) 555 0100 44"),
    ("é é +49 dreißig, +49 30 eins zwei drei vier fünf sechs", "phone", "+49 30 eins zwei drei vier fünf sechs"),
])
def test_disguises_are_found_where_they_stand(text, kind, span):
    start = text.index(span)
    assert (kind, start, start + len(span), False) in identifiers(text)


@pytest.mark.parametrize("text", ["look at example.com", "one two three four", "we met at noon dot", "10² m · 5 – 7", "x[.]y", "0.1.2", "Straße – 1914–1918, одна"])
def test_clean_text_has_none(text):
    assert identifiers(text) == []


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "1.", "+1", "a@", "one ", " at ", "a dot ", "(", "​"])
def test_time_grows_with_the_length_only(piece):
    start = time.perf_counter()
    identifiers(piece * 100_000)
    assert time.perf_counter() - start < 20


def test_spans_and_masks_of_a_table(spark):
    rows = [(1, None, "c"), (2, "", "c"), (3, "é me@ex.com, bo (at) ex (dot) com and +1 (555) 555-0100", "c"), (3, "clean", "c"), (4, "x dot me@ex.com", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = [[tuple(s) for s in r["found"]] for r in find_personal_data(frame).collect()]
    assert got == [[], [], [("email", 2, 11, True), ("email", 13, 33, False), ("phone", 38, 55, True)], [], [("email", 0, 15, False), ("email", 6, 15, True)]]
    assert [r["text"] for r in mask_personal_data(frame).collect()] == [None, "", "é [email], [email] and [phone]", "clean", "[email]"]
    assert find_personal_data(frame.limit(0)).count() == 0
