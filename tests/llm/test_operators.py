"""Corpus operators against brute force, round trips and held-out labels, with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from couponlab.llm import (decontamination, licences, mixing, near_texts, page_text, privacy, queries, repeats, simhash, sketches,
                           token_files, toxicity)

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size int, place int, score double"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, 1, "x", 3, 4, 0.5) for i, t, s in rows], COLUMNS)


def words(start, count):
    return " ".join(f"word{i} of" for i in range(start, start + count))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, a long text, repeated rows and copies with small changes."""
    long = words(0, 30_000)
    return table(spark, [(1, None, "a"), (2, "", "a"), (3, " \n", None), (4, long, "b"), (4, long, "b"), (5, long[:-4] + "end", "b"),
                         (None, "text of a row without id", "b"), (7, words(5, 80), None), (8, words(5, 80), "a"), (9, "Über 𝔘𝔫𝔦", "c")])


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def assert_components(rows):
    """Components equal those of all pairs within four bits, and carry the smallest id."""
    roots = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(rows), 2):
        if ((a["simhash"] ^ b["simhash"]) & (1 << 64) - 1).bit_count() <= 4:
            roots = [roots[i] if r == roots[j] else r for r in roots]
    for root in set(roots):
        own = [r for r, at in zip(rows, roots) if at == root]
        ids = [r["doc_id"] for r in own if r["doc_id"] is not None]
        assert {r["component_id"] for r in own} == {min(ids, default=None)}


def test_components_equal_brute_force(spark, odd, empty):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == 10
    assert_components(rows)
    assert {r["component_id"] for r in rows if r["doc_id"] in (1, 2, 3)} == {1}
    assert simhash.near_duplicates(empty).count() == 0


def test_rows_without_id_link_other_documents(spark, monkeypatch):
    """Fingerprints are set by hand: 0 and 2^8 - 1 are only near through 2^4 - 1, which has no id."""
    prints = spark.createDataFrame([(1, 0), (None, 15), (-2, 255), (5, -1), (None, 1 << 40 | 1 << 50 | 3 << 60)], "doc_id bigint, simhash bigint")
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, words: documents)
    rows = simhash.near_duplicates(prints).collect()
    assert_components(rows)
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"]} == {1: -2, -2: -2, 5: 5}


def test_dense_cells_keep_chains_together():
    """A long chain of fingerprints in one cell stays connected without giving all pairs."""
    import pandas as pd

    prints = np.array([(1 << i) - 1 for i in range(60)], np.uint64).view(np.int64)
    rows = pd.DataFrame({"cell": 1, "simhash": prints})
    edges = pd.concat(simhash.linking_edges(4)(iter([rows[:30], rows[30:]])))
    assert len(edges) == 59
    parents = list(range(60))
    for a, b in zip(edges["a"].map(int.bit_length), edges["b"].map(int.bit_length)):
        assert abs(a - b) <= 4
        old, new = parents[a], parents[b]
        parents = [new if p == old else p for p in parents]
    assert len(set(parents)) == 1


def test_token_segments_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [0], [2 ** 32 - 1] * 200, rng.integers(0, 50_000, 1000), np.r_[rng.integers(5, 9, 500), [4_000_000_000]]):
        ids = np.array(ids, "<u4")
        assert np.array_equal(token_files.unpack(token_files.pack(ids)), ids)


def test_token_files_equal_direct_encoding(spark, odd, empty, tokenizer_json, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    extra = table(spark, [(10, "It's here, isn't it?! A<|endoftext|>b C'ÉTAIT 3.5 ,,. x. Σας", "a")])
    documents = odd.union(extra)
    token_files.write_tokens(documents, tokenizer_json, 1, str(tmp_path / "tokens"))
    start, found = 0, token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    texts = {r["doc_id"]: r["text"] for r in documents.collect() if r["doc_id"] is not None}
    assert [r["doc_id"] for r in found] == [None, 1, 2, 3, 4, 4, 5, 7, 8, 9, 10]
    for row in found:
        assert row["start"] == start
        start += row["n_tokens"]
        if row["doc_id"] is not None:
            ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(row["ids"], "<u4").tolist() == ids
            assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    token_files.write_tokens(empty, tokenizer_json, 1, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_mix_meets_targets(spark, odd, empty):
    rows = [(i, "w " * (1 + i % 40), "abc"[i % 3] if i % 7 else None) for i in range(3000)]
    mixed = mixing.mix(table(spark, rows)).toPandas()
    by_source = mixed.groupby("source", dropna=False).agg({"target": "first", "taken": "sum", "source_size": "first", "size": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 40).all()
    assert abs(by_source["target"].sum() - 1.5 * mixed["size"].sum()) < 1e-6 * mixed["size"].sum()
    assert (by_source["target"] <= 2 * by_source["source_size"]).all() and (mixed["taken"] <= 2 * mixed["size"]).all()
    again = mixing.mix(odd)
    assert again.count() == 10 and sorted(again.collect(), key=str) == sorted(mixing.mix(odd).collect(), key=str)
    assert mixing.emit(odd, again).count() == again.agg({"copies": "sum"}).first()[0]
    assert mixing.mix(empty).count() == 0


def test_benchmark_items_with_other_values(spark, empty):
    item = "If Tom has 12 apples and gives 5 apples to Ann, so how many apples does Tom have in the end?"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string")
    other = item.replace("Tom", "Eva").replace("12", "40")
    mixed_up = other.replace("does Eva", "does Ben")
    documents = table(spark, [(1, f"Before it. {item} After it.", "a"), (2, f"As asked:\n{other}", "a"), (3, mixed_up, "a"),
                              (4, words(0, 50), "a"), (5, None, "a"), (None, item, "a"), (6, item[:40], "a")])
    found = {r["doc_id"]: r["changed_slots"] for r in decontamination.contaminated(documents, benchmark).collect()}
    assert found == {1: 0, 2: 2}
    assert decontamination.contaminated(empty, benchmark).count() == 0


def test_toxicity_on_held_out_labels(spark, small_dir, odd, empty):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    held = [(r["score"], labels[r["doc_id"]]) for r in queries.document_toxicity(spark, small_dir).collect()
            if r["held_out"] and r["doc_id"] in labels]
    toxic, clean = ([s for s, y in held if y == v] for v in (1, 0))
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in toxic for b in clean])
    assert auc > 0.8
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.toxicity_scores(odd, none).where("score between 0 and 1").count() == 10
    assert toxicity.toxicity_scores(empty, none).count() == 0


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(3)
    idf = rng.uniform(1, 5, 30)
    hits = [(i, i % 2, *(lambda t: (t, rng.integers(1, 4, len(t))))(rng.choice(30, rng.integers(1, 6), replace=False))) for i in range(700)]
    index = toxicity.ExampleIndex.build(hits, idf, 0.1)

    def vector(terms, counts):
        out = np.zeros(30)
        out[terms] = (1 + np.log(counts)) * idf[terms]
        return out / np.linalg.norm(out)

    for _, _, terms, counts in hits[:40]:
        want = np.sort([vector(t, c) @ vector(terms, counts) for _, _, t, c in hits])[::-1][:9]
        assert np.allclose(index.nearest(terms, counts, 9)[1], want[want > 0], atol=1e-4)


@pytest.mark.parametrize("length,phrase", [(40, 25), (40, 39)])
def test_repeats_equal_brute_force(spark, length, phrase):
    rng = np.random.default_rng(5)
    shared = "".join(rng.choice(list("abcdé"), 300))
    texts = ["".join(rng.choice(list("abcdé"), n)) for n in (10, 39, 200, 500)]
    texts += [texts[2] + shared[:39] + texts[3][:60], shared + "x" + shared[100:180], "a" * 150, None, "", texts[1] + shared[50:91]]
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in raw:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    found = {r["doc_id"]: r for r in repeats.remove_repeats(table(spark, [(i, t, "a") for i, t in enumerate(texts)]), length, phrase).collect()}
    for i, text in enumerate(raw):
        gone = {j + k for j in range(len(text) - length + 1) if seen[text[j:j + length]] > 1 for k in range(length)}
        assert bytes(found[i]["kept"]) == bytes(b for j, b in enumerate(text) if j not in gone)
        assert sum(s["end"] - s["start"] for s in found[i]["removed"]) == len(gone)


def test_repeats_of_odd_rows(odd, empty):
    kept = {(r["doc_id"], len(r["kept"])) for r in repeats.remove_repeats(odd).collect()}
    assert {(1, 0), (2, 0), (3, 2), (4, 0), (7, 0), (8, 0)} <= kept
    assert repeats.remove_repeats(empty).count() == 0


def test_sketches(spark, odd, empty):
    rows = {r["doc_id"]: r for r in sketches.fingerprint_edits(odd).collect()}
    assert rows[7]["sketch"] == rows[8]["sketch"] and rows[7]["near_next"] == 1.0
    assert rows[1]["sketch"] == [] and rows[1]["near_next"] == 1.0 and rows[9]["edited"] == "Über"
    texts = table(spark, [(1, words(0, 2000), "a"), (2, words(500, 100), "a"), (3, words(9000, 100), "a")])
    found = [r["sketch"] for r in sketches.add_sketch(texts, "text", "sketch").orderBy("doc_id").collect()]
    assert set(found[1]) - set(found[0]) == set() and not set(found[2]) & set(found[0])
    assert sketches.fingerprint_edits(empty).count() == 0


def test_personal_data_equals_plain_patterns(spark, odd, empty):
    """The addresses and numbers are made up for the test."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
             "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    texts = ["a@b.com_x@y.org, 𝔘 me@site.example.", "1.2.3.4.5.6.7.8 300.1.1.1 010.0.0.255 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
             "+49 (30) 1234-567, +1 2 and +12345678901234567", "x@y @z. .@a.b", "0.0.0.0 " + "9" * 3000, None, ""]

    def digits(value):
        return re.sub("[^0-9]", "", value)

    def valid(kind, value):
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits(value))))
            return 16 <= len(digits(value)) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits(value)) <= 15

    found = {r["doc_id"]: r for r in privacy.sanitise(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, p in enumerate(plain.values()) for m in re.finditer(p, text or "") if valid(list(plain)[k], m[0])]
        assert [tuple(s) for s in found[i]["spans"]] == want
    assert found[0]["sanitised"] == "[EMAIL][EMAIL], 𝔘 [EMAIL]."
    assert privacy.sanitise(odd).count() == 10 and privacy.sanitise(empty).count() == 0


def test_revealing_terms_are_sanitised(spark):
    """The person and the number are made up for the test."""
    rows = [(i, f"Please call Zebulon today at +49 30 1234567, case x{i} now", "a") for i in range(3)]
    rows += [(i, f"Please call somebody today, case x{i} now", "a") for i in range(10, 60)]
    found = {r["doc_id"]: r["sanitised"] for r in privacy.sanitise(table(spark, rows)).collect()}
    assert found[1] == "Please call [NAME] today at [PHONE], case x1 now"
    assert found[12] == rows[5][1]


def test_only_texts_that_repeat_are_moved(spark, odd):
    texts = odd.selectExpr("xxhash64(doc_id, text) AS row", "text")
    distinct, clean = privacy.distinct_rows(texts), privacy.sanitise(odd)
    assert sorted(map(tuple, distinct.collect()), key=str) == sorted({tuple(r) for r in texts.collect()}, key=str)
    assert distinct.count() == 9 and clean.count() == 10
    for frame in (distinct, clean):
        assert "Exchange hashpartitioning" not in frame._jdf.queryExecution().executedPlan().toString()


def test_main_text_of_pages(spark):
    """The pages are made up for the test."""
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav><div class="cookie-notice">Cookies</div>'
            '<article><h1>Title &amp; more</h1><p>One<br>two <b>bold</b>\n text<p>Next{n}<div class="x1"><span>Site offer</span></div></article>'
            '<section id="comments"><p>Reader</p></section><footer>&copy; me</footer></body></html>')
    rows = [(n, "http://h.example/p", page.replace("{n}", str(n))) for n in range(6)]
    rows += [(10, None, "<p>Plain &lt;b&gt;"), (11, "http://h.example/q", None), (12, "http://k.example/", page), (13, "x", "<article><p>Cut o<foot")]
    found = {r["page_id"]: r["text"] for r in page_text.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3] == "Title & more\n\nOne two bold text\n\nNext3"
    assert found[12].endswith("Next{n}\n\nSite offer")
    assert (found[10], found[11], found[13]) == ("Plain <b>", "", "Cut o")


def test_licences_and_inheritance(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0\ncode"),
            ("a/b/c/d/COPYING", "This work is licensed under the GNU General\nPublic License, version 3."), ("a/b/c/d/z.py", None), ("e/x.py", ""), (None, "code")]
    found = {r["path"]: (r["licence"], r["source"], r["folder"]) for r in
             licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/b/c/x.py"] == ("MIT", "inherited", "a") and found["a/b/y.py"] == ("Apache-2.0", "own", None)
    assert found["a/b/c/d/z.py"] == ("GPL-3.0", "inherited", "a/b/c/d")
    assert found["e/x.py"] == found[None] == (None, None, None)


def test_full_licence_texts_and_headers(spark):
    """Real licence texts with a made-up holder, and the usual headers of source files."""
    texts = {name: text for name, (text,) in licences.full_texts().items()}
    holder = "Copyright (c) 2021 Quentin Zyx and the Vorpal contributors\n\n"
    bsd = "/*\n * " + (holder + texts["BSD-2-Clause"]).replace("\n", "\n * ") + "*/\n"
    gnu = """# vorpal - cuts things
# Copyright (C) 2021 Quentin Zyx
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
import vorpal
"""
    code = "".join(f"int value{i} = compute{i}(first{i}, second{i});\n" for i in range(200))
    rows = [(f"{name}/LICENSE", holder + text) for name, text in texts.items()] + [(f"{name}/src/x.c", code) for name in texts]
    rows += [("h/bsd.c", bsd + code), ("h/gnu.py", gnu + code), ("h/spdx.c", "// SPDX-License-Identifier: GPL-2.0-or-later\n" + code),
             ("h/two.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0\n" + code), ("h/none.c", code),
             ("h/agpl", "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n"
              + texts["GPL-3.0"].split("\n\n", 1)[1].replace("GNU General", "GNU Affero General"))]
    found = {r["path"]: r["licence"] for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {n: (found[f"{n}/LICENSE"], found[f"{n}/src/x.c"]) for n in texts} == {n: (n, n) for n in texts}
    assert {p[2:]: v for p, v in found.items() if p.startswith("h/")} == {
        "bsd.c": "BSD-2-Clause", "gnu.py": "GPL-2.0", "spdx.c": "GPL-2.0", "two.rs": "MIT OR Apache-2.0", "none.c": None, "agpl": "AGPL-3.0"}


def test_revealing_terms_are_sanitised_everywhere(spark):
    """The people and the number are made up for the test.  The six texts share few shingles, so each is evidence."""
    far = [" and so on with somebody" * 10 + "".join(f" x{i} ask" for _ in range(60)) + "".join(f" and x{i} today x{i + k}" for k in range(9)) for i in range(6)]
    rows = [(i, f"Please call +49 30 1234567 today{far[i]}, says Bo Zebulon. Ask Zebulon, case x{i}", "a") for i in range(6)]
    rows += [(i, f"Please call somebody today and says so on with: ask, case x{i}", "a") for i in range(10, 400)]
    rows += [(500, "Nobody but ZEBULON was there", "a")]
    found = {r["doc_id"]: r["sanitised"] for r in privacy.sanitise(table(spark, rows), threshold=0.9).collect()}
    assert found[1] == f"Please call [PHONE] today{far[1]}, says [NAME] [NAME]. Ask [NAME], case x1"
    assert found[500] == "Nobody but [NAME] was there" and found[12] == rows[8][1]


def test_word_encoder_equals_the_tokenizer(tokenizer_json, monkeypatch):
    """Random strings of letters, accents, digits and signs, made up for the test, with a store that is soon full."""
    monkeypatch.setattr(token_files, "CACHED_WORDS", 500)
    draw, signs = random.Random(4), [chr(c) for c in (*range(33, 127), *range(0xA1, 0x180))]
    signs += [*"abcdefgh" * 20, *"   \n\t…„–\u0308\u0301字ΦΣς", "<|endoftext|>", "'s", "'LL", ". ", ", "]
    texts = [None, ""] + ["".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(5000)]
    encoder = token_files.WordEncoder(tokenizer_json)
    want = encoder.ids.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    found = [ids for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at:at + 100])]
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [w.ids for w in want]


def test_benchmark_items_with_equal_values_misspelt_names_and_other_capitals(spark):
    item = ("If Tom has 12 apples and gives 5 apples to Ann, then how many of all the apples that were in the big basket on the old "
            "kitchen table does he still have left in the end when Tom goes home?")
    names = "Then Ann met Bob, Carl, Dora and Emil near Fulda while Gina saw Hans, Ida and Jon"
    benchmark = spark.createDataFrame([(1, item), (2, names), (3, "Count every apple on the table")], "item_id bigint, text string")
    documents = table(spark, [(1, item.replace("12", "7").replace("5", "7"), "a"), (2, item.replace("when Tom", "when Tim"), "a"),
                              (3, names.lower(), "a"), (4, names.upper(), "a"), (5, "A line without a stop\nCount every apple on the table", "a")])
    found = {(r["doc_id"], r["item_id"]): r["changed_slots"] for r in decontamination.contaminated(documents, benchmark).collect()}
    assert found == {(1, 1): 2, (2, 1): 0, (3, 2): 0, (4, 2): 0, (5, 3): 0}


def test_number_series_match_only_as_they_stand(spark):
    """A table of 100,000 numbers does not match every series of the benchmark, but holds the one that was copied into it."""
    series = [" ".join(str(7 * i + j * j) for j in range(20)) for i in range(20)]
    benchmark = spark.createDataFrame(list(enumerate(series)), "item_id bigint, text string")
    numbers = " ".join(str(10 ** 6 + i) for i in range(100_000))
    documents = table(spark, [(1, numbers, "a"), (2, f"{numbers} {series[3]} {numbers}", "a")])
    found = decontamination.contaminated(documents, benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(2, 3)]


def test_sections_of_the_article_stay(spark):
    """The page is made up for the test."""
    page = ('<article><h2 id="related-work">Related work</h2><section id="comments"><p>On comments</p></section><div class="search-methods">'
            'Search</div><div class="notice">Mind the gap</div><div class="share-buttons">Share</div><div role="navigation">Up</div></article>')
    rows = spark.createDataFrame([(1, "http://h.example/", page)], "page_id bigint, url string, html string")
    assert page_text.main_texts(rows).first()["text"] == "Related work\n\nOn comments\n\nSearch\n\nMind the gap"


def test_near_copies_with_null_and_shared_ids(spark):
    rows = [(None, words(0, 90), "a"), (None, words(5000, 90), "a"), (1, words(9000, 90), "a"), (1, words(20_000, 90), "a"),
            (3, words(9000, 90), "a"), (None, words(20_000, 90), "a"), (1, words(9000, 90), "a")]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, rows), "").collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted((str(i), t) for i, t, _ in rows[:4])


def test_every_marking_term_is_kept(spark):
    """The words are made up for the test."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    marks = " ".join(f"q{a}{b}" for a in letters for b in letters)
    rows = [(marks if i % 2 else "plain text", i % 2) for i in range(60)]
    assert len(toxicity.marking_terms(spark.createDataFrame(rows, "text string, label int"))) == 676


def test_pipeline_judges_rows_without_or_with_shared_ids(spark, tmp_path):
    """Toxic and leaked texts go and clean ones stay, whatever their ids. Texts and words are made up for the test."""
    toxic, clean = "you blarg blarg snorf " * 9, "a calm note about apples and pears " * 5
    item = "How many of the nine green boats on the long river carried seven bags of fine white salt?"
    labelled = [(i, f"{toxic if i % 2 else clean} {i}", "a") for i in range(100, 300)]
    rows = [(None, toxic, "a"), (None, clean, "a"), (7, toxic, "a"), (7, clean, "b"), (None, item, "b"), (8, item, "b"), (8, clean + "8", "b")]
    spark.createDataFrame([(i, i % 2) for i in range(100, 300)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.drop_toxic(spark, table(spark, labelled + rows), str(tmp_path))
    assert left.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    found = [(r["doc_id"], r["text"]) for r in left.collect() if r["doc_id"] is None or r["doc_id"] < 100]
    assert sorted(map(str, found)) == sorted(str((i, t)) for i, t, _ in rows if t != toxic)
    left = corpus_pipeline.drop_benchmark_leaks(spark, left, str(tmp_path))
    assert {(r["doc_id"], r["text"]) for r in left.collect() if r["doc_id"] is None or r["doc_id"] < 100} == {(None, clean), (7, clean), (8, clean + "8")}
    mixed = corpus_pipeline.mix_sources(spark, table(spark, [(None, f"{words(i, 9)}", "a") for i in range(40)]), str(tmp_path)).collect()
    assert 50 <= len(mixed) <= 70 and {r["doc_id"] for r in mixed} == {None} and len({r["text"] for r in mixed}) == 40


def test_repeated_subtrees_of_a_site_without_main_elements_go(spark):
    """The pages are made up for the test: no tag or class tells what belongs to the site."""
    page = ('<body><div class="a1"><p>Vorpal Times</p><ul><li>Home<li>World</ul></div><div class="a2"><h2>Story {n}</h2><p>It was day {n} of the {m}.</p>'
            '<p>More of it will follow on another day.</p></div><p>Call us any time</p><div><div>All rights</div><p>Page {n}</p></div></body>')
    rows = [(n, "http://h.example/p", page.format(n=n, m="long summer " * n)) for n in range(3, 12)]
    rows += [(20, "http://few.example/", page.format(n=1, m="winter")), (21, None, page.format(n=1, m="winter")), (22, "http://h.example/", None)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.main_texts(table).collect()}
    assert found[3] == "Story 3\n\nIt was day 3 of the long summer long summer long summer .\n\nPage 3"
    assert found[20] == found[21] and found[20].startswith("Vorpal Times\n\nHome\n\nWorld\n\nStory 1") and found[22] == ""
    assert page_text.main_texts(table.limit(0)).count() == 0


def test_ordinary_words_of_near_copies_stay(spark):
    """The number and the people are made up for the test.  Ten copies of one text differ in a word and share its rare words."""
    letter = "The wobbly gazebo beside the turnpike was painted " + " ".join(f"shade{chr(97 + i)}" for i in range(20)) + " by hand, call +49 30 7654321"
    rows = [(i, f"{letter} now{i}", "a") for i in range(10)]
    rows += [(i, f"Case {i}: ask {who} at +49 30 1111111 about {what}", "a") for i, (who, what) in enumerate(
        [("Zebulon", "the old roof"), ("our Zebulon", "a new car"), ("only Zebulon", "more fish")], 20)]
    rows += [(i, f"In case {i} nobody had anything to ask about", "a") for i in range(100, 300)]
    found = {r["doc_id"]: r["sanitised"] for r in privacy.sanitise(table(spark, rows)).collect()}
    assert found[4] == rows[4][1].replace("+49 30 7654321", "[PHONE]")
    assert found[20] == "Case 20: ask [NAME] at [PHONE] about the old roof"


def test_near_copies_equal_all_pairs(spark):
    """Every group keeps a row, and a row is a copy if and only if a smaller row is near it."""
    draw = random.Random(8)
    texts = []
    for _ in range(12):
        base = draw.choices([f"w{i}" for i in range(400)], k=draw.randint(4, 90))
        for _ in range(draw.randint(1, 5)):
            texts.append(" ".join(base[:-1] + [draw.choice([base[-1], "other"])]))
    texts += ["", " ", "one", "one"]

    def shingles(text):
        parts = text.split()
        return {tuple(parts[i:i + 5]) for i in range(max(len(parts) - 4, 1))} if parts else set()

    sets = [shingles(t) for t in texts]
    want = {j for i, j in combinations(range(len(texts)), 2) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    found = near_texts.near_copies(spark.createDataFrame(list(enumerate(texts)), "row long, text string"))
    assert {r["row"] for r in found.collect()} == want


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """The addresses and numbers are made up for the test."""
    rows = [(1, "a@b.org c@d.org e@f.org 10.0.0.1 +49 30 1234567", "a"), (2, "10.0.0.2 10.0.0.3, 4111 1111 1111 1111", "a"), (3, None, "a")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["n_term"]) for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert found == {1: (3, 1, 0, 1, 0), 2: (0, 2, 1, 0, 0), 3: (0, 0, 0, 0, 0)}
