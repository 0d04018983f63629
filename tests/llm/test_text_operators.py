"""Text operators against brute-force versions on small invented rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.llm import substring_dedup
from panelrisk.llm.decontamination import benchmark_overlaps, remove_contaminated
from panelrisk.llm.html_text import extract_main_text, main_text
from panelrisk.llm.language_id import identify_language, train
from panelrisk.llm.licenses import scan_licenses
from panelrisk.llm.line_dedup import line_chunks, remove_repeated_lines
from panelrisk.llm.ngram_join import similar_text_groups
from panelrisk.llm.packing import Capacity, best_fit, pack_documents
from panelrisk.llm.substring_dedup import remove_repeated_substrings

SCHEMA = "doc_id long, text string, component string, n long"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the tests: near copies, chains of copies, blanks, ties and a shared passage."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(60))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "x" * 5000), (7, "ab " * 900)]
    for k in range(40):
        words = [word() for _ in range(rng.randint(5, 150))]
        for c in range(rng.choice((1, 1, 2, 6))):
            rows.append((10 + 10 * k + c, " ".join(words) + ("\n" + passage if k % 3 == 0 else "")))
            words[rng.randrange(len(words))] = word()
    return [(i, t, "c", 0) for i, t in rows] + [(10, rows[7][1], "c", 0), (None, rows[8][1], "c", 0)]


def _shingles(text, pattern=r"[^\x20\x09-\x0D]+", lower=lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)):
    w = re.findall(pattern, lower(text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


@pytest.mark.parametrize("block_sets", [512, 2])
def test_similar_text_groups_match_all_pairs(spark, texts, block_sets):
    got = Counter(tuple(r) for r in similar_text_groups(spark.createDataFrame(texts, SCHEMA), block_sets=block_sets).collect())
    named = [(i, _shingles(t)) for i, t, *_ in texts if i is not None]
    root = list(range(len(named)))
    changed = True
    while changed:
        changed = False
        for a, (_, x) in enumerate(named):
            for b, (_, y) in enumerate(named[:a]):
                if x and 100 * len(x & y) >= 75 * len(x | y) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    low = defaultdict(lambda: 10**9)
    for k, (i, _) in enumerate(named):
        low[root[k]] = min(low[root[k]], i)
    want = Counter((i, len(x), low[root[k]]) for k, (i, x) in enumerate(named))
    want[(None, len(_shingles(texts[-1][1])), None)] += 1
    assert got == want


def test_repeated_substrings_match_a_count_of_all_strings(spark, texts):
    got = Counter((r["doc_id"], bytes(r["kept"]), len(r["spans"])) for r in remove_repeated_substrings(spark.createDataFrame(texts, SCHEMA)).collect())
    data = [(i, (t or "").encode()) for i, t, *_ in texts]
    seen = Counter(b[k:k + 200] for _, b in data for k in range(len(b) - 199))
    want = Counter()
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        want[(i, np.frombuffer(b, np.uint8)[~gone].tobytes(), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()))] += 1
    assert got == want


def test_a_text_with_repeats_in_many_fragments_is_one_row(spark, texts, monkeypatch):
    docs, tables = spark.createDataFrame(texts, SCHEMA), []
    write = substring_dedup.written
    whole = sorted(map(tuple, substring_dedup.repeated_spans(docs).collect()))
    monkeypatch.setattr(substring_dedup, "written", lambda df, purpose: tables.append(write(df, purpose)) or tables[-1])
    monkeypatch.setattr(substring_dedup, "FRAGMENT_ROWS", 100)
    assert sorted(map(tuple, substring_dedup.repeated_spans(docs).collect())) == whole
    keys = [r["key"] for r in tables[0].select("key").collect()]
    assert len(keys) == len(set(keys)) > 20


def test_line_chunks_do_not_depend_on_neighbouring_texts():
    texts = [b"", b"one line", b"\n\n", b"".join(b"line %d\n" % k for k in range(50)), b"x" * 5000 + b"\ny\nz", b"", b"a\nb\nc\nd\ne\nf", b""]
    together = list(zip(*(x.tolist() for x in line_chunks(texts)), strict=True))
    alone = [(k, *x[1:]) for k, text in enumerate(texts) for x in zip(*(x.tolist() for x in line_chunks([text])), strict=True)]
    assert together == alone
    for k, text in enumerate(texts):
        assert b"".join(text[a:b] for t, a, b, *_ in together if t == k) == text


def test_repeated_lines_keep_the_first_copy(spark):
    block = "".join(f"line {k} of a passage made up for this test\n" for k in range(30))
    rows = [(1, "start\n" + block + "end", "a", 1), (2, "other\nlines\n" + block + "last", "b", 2), (3, "end\n", "c", 3), (4, None, "d", 4), (5, "", "e", 5), (6, "end", "f", 6)]
    out = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: out[i]["text"] for i in (1, 3, 4, 5, 6)} == {i: t for i, t, *_ in rows if i != 2}
    assert out[2]["lines_removed"] >= 20 and out[2]["text"].startswith("other\n") and out[2]["text"].endswith("last")
    assert out[2]["component"] == "b" and sum(r["lines_removed"] for r in out.values()) == out[2]["lines_removed"]
    assert len(out[2]["text"].split("\n")) + out[2]["lines_removed"] == len(rows[1][1].split("\n"))


def test_all_repeated_neighbours_are_cut(spark):
    rng = random.Random(8)
    docs = [[f"line {rng.randrange(60)} made up for this test" for _ in range(rng.randint(1, 12))] for _ in range(60)]
    docs += [docs[3] + docs[4], docs[5], ["short", "passage"], ["new", "short", "passage", "end"], ["same"] * 4]
    seen, want = set(), {}
    for k, lines in enumerate(docs):
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:], strict=False)):
            gone |= {i, i + 1} if pair in seen else set()
            seen.add(pair)
        want[k] = ([x for i, x in enumerate(lines) if i not in gone], len(gone))
    for mark in ("\n", "\n \n"):  # blank lines between the others change nothing
        rows = [(k, mark.join(lines), "", 0) for k, lines in enumerate(docs)]
        out = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {r["doc_id"]: [x for x in r["text"].split("\n") if x.strip()] for r in out} == {k: lines for k, (lines, _) in want.items()}
        assert mark != "\n" or {r["doc_id"]: r["lines_removed"] for r in out} == {k: n for k, (_, n) in want.items()}


def test_benchmark_items_are_found_in_long_texts(spark, texts):
    long = " ".join(f"w{k}" for k in range(20000))
    docs = texts + [(9001, long, "c", 0), (9002, "Before, the QUICK brown fox jumps over a lazy dog! " + long, "c", 0)]
    items = [(1, "the quick brown fox jumps over a lazy dog"), (2, "w500 w501 w502 w503 w504 w505 w506"), (3, None), (4, " "), (None, "one two"), (5, "one two"), (5, "one two")]
    frame = spark.createDataFrame(docs, SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in benchmark_overlaps(frame, bench).collect()}
    assert got == {(9002, 1): 1.0, (9001, 2): 1.0, (9002, 2): 1.0, (4, 5): 1.0, (5, 5): 1.0}
    kept = remove_contaminated(frame, bench)
    assert kept.columns == frame.columns and kept.count() == len(docs) - 4
    assert benchmark_overlaps(frame, bench.limit(0)).count() == 0 and benchmark_overlaps(frame.limit(0), bench).count() == 0


def test_license_notices_are_found_anywhere(spark, texts):
    filler = " ".join(f"w{k}" for k in range(3000))
    docs = texts + [(9001, f"{filler}\nReleased under the MIT License.\n{filler}", "c", 0), (9002, "Licensed under the Apache License, Version 2.0", "c", 0), (9003, "the license of the work", "c", 0)]
    got = {(r["doc_id"], r["license"]) for r in scan_licenses(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {(9001, "MIT"), (9002, "Apache-2.0")}


def test_similar_licenses_are_told_apart(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
           "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    names = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    want = [(gnu.format("", 2), {"GPL-2.0"}), (gnu.format("", 3), {"GPL-3.0"}), (gnu.format("Affero ", 3), {"AGPL-3.0"}), (gnu.format("Lesser ", 2.1), {"LGPL-2.1"}),
            (gnu.format("", 2) + gnu.format("", 3), {"GPL-2.0", "GPL-3.0"}), ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
            ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}), (bsd, {"BSD-2-Clause"}), (bsd + names, {"BSD-3-Clause"}),
            (bsd + names + bsd, {"BSD-2-Clause", "BSD-3-Clause"}), (bsd.split(":")[0], {"BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"}), (isc + ".", {"0BSD"}),
            (isc + ", provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}), ("Licensed under the MIT License", {"MIT"}),
            ("Licensed under CC BY-NC-SA 4.0", {"CC-BY-NC-SA-4.0"}), ("Licensed under CC BY-NC 4.0.", {"CC-BY-NC-4.0"}), ("Boost Software License - Version 1.0", {"BSL-1.0"}),
            ("made available under the Eclipse Public License 2.0", {"EPL-2.0"}), ("Creative Commons CC0 1.0 Universal", {"CC0-1.0"}), ("This is free and unencumbered software released into the public domain.", {"Unlicense"})]
    rows = [(k, f"some words before it\n{text}\nand some words after", "", 0) for k, (text, _) in enumerate(want)]
    got = defaultdict(set)
    for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect():
        got[r["doc_id"]].add(r["license"])
    assert [(text, got[k]) for k, (text, _) in enumerate(want)] == want


def test_license_tags_are_found_by_their_form(spark):
    code = "int main() { return 0; }\n" * 300
    made = {1: f"# SPDX-License-Identifier: MIT\n{code}", 2: f"{code}// SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0) */", 3: "SPDX-License-Identifier:", 4: f"{code}* SPDX-License-Identifier: MIT.\nSPDX-License-Identifier: MIT", 5: None}
    got = {(r["doc_id"], r["license"]): r for r in scan_licenses(spark.createDataFrame([(i, t, "c", 0) for i, t in made.items()], SCHEMA)).collect()}
    assert set(got) == {(1, "MIT"), (2, "GPL-2.0-only"), (2, "Apache-2.0"), (4, "MIT")}
    assert got[1, "MIT"]["first_word"] == 0 and got[4, "MIT"]["first_word"] == 4 * 300


def test_columns_named_like_internal_ones_are_kept(spark):
    line = "the same two lines stand in both of these texts, and they are long enough to count\nas a passage that repeats, which is what this test needs to see every step at work here\n"
    names = ["_row", "_cuts", "_key", "_spans", "_letters", "row", "Cuts", "key", "found_spans", "LETTERS"]
    docs = spark.createDataFrame([(i, line * 2, *range(len(names))) for i in (1, 2)], ", ".join(["doc_id long", "text string", *(f"`{n}` long" for n in names)]))
    for result in (remove_repeated_lines(docs), remove_repeated_substrings(docs), identify_language(docs, train(docs.withColumn("lang", F.lit("en"))))):
        assert [tuple(r[n] for n in names) for r in result.collect()] == [tuple(range(len(names)))] * 2


def test_languages_by_held_out_texts(spark):
    rng = random.Random(1)
    make = lambda syllables: " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(40))
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ö"], "cc": ["the", "ing", "ou"]}  # languages made up for this test
    rows = [(k, make(kinds[lang]), lang, 0) for k, lang in enumerate(list(kinds) * 30)]
    model = train(spark.createDataFrame(rows, SCHEMA), language_column="component")
    odd = [(1000, None, None, 0), (1001, "", None, 0), (1002, "12 34 !", None, 0), (1003, make(kinds["bb"]) * 2000, None, 0)]
    fresh = [(2000 + k, make(kinds[lang]), lang, 0) for k, lang in enumerate(list(kinds) * 20)]
    out = {r["doc_id"]: r for r in identify_language(spark.createDataFrame(odd + fresh, SCHEMA), model).collect()}
    assert [out[k]["lang_pred"] for k in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "bb"]
    assert all(out[i]["lang_pred"] == lang and 0 <= out[i]["score"] <= 1 for i, _, lang, _ in fresh)
    strange = [(3000, "Ж д щ ю " * 50, None, 0), (3001, "".join(rng.choice("qxzjvwpy ") for _ in range(400)), None, 0)]  # no language, made up for this test
    judged = {r["doc_id"]: r["lang_pred"] for r in identify_language(spark.createDataFrame(strange + fresh, SCHEMA), model, most=3.0).collect()}
    assert judged == {3000: "und", 3001: "und"} | {i: lang for i, _, lang, _ in fresh}
    nothing = train(spark.createDataFrame(rows, SCHEMA).limit(0), language_column="component")
    assert {r["lang_pred"] for r in identify_language(spark.createDataFrame(fresh, SCHEMA), nothing).collect()} == {"und"}


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>First   part<br>goes on. It is long enough to count.<p>x</p><div class=ad>Buy</div><p>Last.</p><section id="comments"><p>Nice!</p></section></article>
<aside>More</aside><footer>&copy; me</footer></body></html>"""  # made up for this test


def test_main_text_keeps_the_article_only(spark):
    want = "A & B\n\nFirst part goes on. It is long enough to count.\n\nx\n\nLast."
    assert main_text(PAGE) == want
    bare = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert "First part goes on" in main_text(bare) and "Home" not in main_text(bare)
    assert main_text(bare) == want
    apart = "<ul><li><a href=/>Home</a></ul><nav></nav><div><div><h1><a href=/a>Title</a></h1></div><div><p>Short.</p></div></div><div><p>" + "Long text. " * 50 + "</p></div><div class=ad>Buy</div><div><p>End.</p></div>"
    assert main_text(apart).split("\n\n") == ["Title", "Short.", ("Long text. " * 50).strip(), "End."]
    rows = extract_main_text(spark.createDataFrame([(1, PAGE, "old"), (2, None, ""), (3, "", ""), (4, "<p", "")], "page_id long, html string, text string")).collect()
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in rows if r["page_id"] < 4} == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize(("page", "want"), [
    ('<div class="content has-sidebar"><p>One.</p></div>', "One."),
    ('<div class="post with-comments"><p>One.</p></div><div class="comments-list">Two</div>', "One."),
    ('<div class="side-by-side"><p>One.</p></div>', "One."),
    ('<div class="sidebar"><p>' + "Long. " * 40 + "</p></div><p>One.</p>", ("Long. " * 40).strip() + "\n\nOne."),
    ("<p title=it's>One.</p><p>It's two.</p><p>Three.</p>", "One.\n\nIt's two.\n\nThree."),
    ("<p>1 > 0</p>tail <b", "1 > 0\n\ntail"),
    ("<p>One.<!-- two <p>three", "One."),
    ("<p>One.</p><script>var a = 1", "One."),
    ("<div>The best site</div><ul>" + "<li><a href=x>Go</a></li>" * 4 + "</ul><h2>Title</h2><p>" + "Text. " * 30 + "</p><p>End.</p><div>© 2024 Acme</div>", "Title\n\n" + ("Text. " * 30).strip() + "\n\nEnd."),
    ("<article><p>" + "Text. " * 30 + "</p><ul>" + "<li><a href=x>Source</a></li>" * 3 + "</ul><p>End.</p></article>", ("Text. " * 30).strip() + "\n\nSource" * 3 + "\n\nEnd."),
])
def test_main_text_of_made_up_pages(page, want):
    assert main_text(page) == want


@pytest.mark.parametrize("piece", ["<a ", '<a href="', "<div class='", "<!", "<script>", '<div class="ad">', "<p>a"])
def test_broken_markup_takes_linear_time(piece):
    start = time.perf_counter()
    main_text(piece * 40_000 + ">")
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("capacity", [Capacity(), Capacity(64, 3, 2000, (1.0, 0.5, 0.5)), Capacity(64, 3, 2000, (1.0, 0.5, 0.5), "dot-product")])
def test_best_fit_keeps_every_capacity(capacity):
    lengths = np.random.default_rng(3).integers(1, capacity.piece_tokens + 1, 500)
    bins, offsets = best_fit(lengths, capacity)
    for b in range(bins.max() + 1):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert lengths[own].sum() <= capacity.tokens and len(own) <= capacity.documents and (lengths[own] ** 2).sum() <= capacity.attention
        assert offsets[own].tolist() == np.r_[0, np.cumsum(lengths[own])[:-1]].tolist()


def test_packed_pieces_hold_the_tokens_of_each_text(spark, texts):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = texts + [(9001, "It's <|endoftext|> İ H̱ \x1c a\xa0b 12", "c", 0), (9002, "long text " * 3000, "c", 0)]
    rows = pack_documents(spark.createDataFrame(texts, SCHEMA), vocabulary).collect()
    tokenizer, want = Tokenizer.from_file(vocabulary), Counter()
    for i, t, *_ in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        for k, start in enumerate(range(0, len(ids), 2048)):
            want[(i, k, start, len(ids[start:start + 2048]), zlib.crc32(ids[start:start + 2048].tobytes()))] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    used = defaultdict(list)
    for r in rows:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in used.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (similar_text_groups(none), remove_repeated_substrings(none), remove_repeated_lines(none), scan_licenses(none), pack_documents(none, vocabulary)):
        assert result.count() == 0
