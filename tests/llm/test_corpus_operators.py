"""Corpus operators against plain Python versions, over small made-up texts with null, blank, repeated and long rows."""

import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartsignal.llm import licenses, mixing, neighbours, packing, pages, passages, quality, repeats, similar, substrings, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("ab cde\nf é日 it's, x1 --- Quite".split(" ")) + str(rng.randrange(900)) for _ in range(n))
    base, shared = text(300), text(80)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, base, " ".join(near), f"{text(60)} {shared} {text(20)}", f"{shared}\n{text(90)}", None, "", " \n\t ", "one", "A b c"]
    texts += ["a b c", "x" * 1500, "same line here\n" * 40, text(9000), f"{text(5)} <|endoftext|>  {text(5)}"]
    out = [(i, x, f"s{i % 3}") for i, x in enumerate(texts)]
    return [*out, out[3], (4, text(70), None), (None, base, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # a column named like a result must not disturb it
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_words", F.lit("x")).repartition(3)


def words(text):
    return WORD.findall(text or "")


def order(doc_id):
    return doc_id if doc_id is not None else 1 << 63


def test_quality_counts(docs, rows):
    got = Counter((x.doc_id, x.n_words, x.word_chars, x.n_dup_lines, x.n_repeat_words) for x in quality.with_quality(docs).collect())
    want = Counter()
    for doc, text, _ in rows:
        w = words(text)
        grams = Counter(zip(w, w[1:], w[2:], strict=False))
        inside = {i + j for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        want[doc, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside)] += 1
    assert got == want


def test_passages_of_earlier_documents_go(docs, rows):
    first = {}
    for doc, text, _ in rows:
        w = words(text)
        for i in range(len(w) - 49):
            key = tuple(w[i : i + 50])
            first[key] = min(first.get(key, 1 << 64), order(doc))
    want = Counter()
    for doc, text, _ in rows:
        w = words(text)
        gone = {i + j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < order(doc) for j in range(50)}
        want[doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = passages.without_shared_passages(docs).collect()
    assert Counter((x.doc_id, x.n_words, x.n_removed, " ".join(words(x.text))) for x in got) == want


def test_strings_found_elsewhere_go(docs, rows):
    data = [(text or "").encode() for _, text, _ in rows]
    count = Counter(x[i : i + 400] for x in data for i in range(len(x) - 399))
    want = Counter()
    for (doc, _, _), x in zip(rows, data, strict=True):
        gone = bytearray(len(x))
        for i in range(len(x) - 399):
            if count[x[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        want[doc, len(x), sum(gone), len(re.findall(b"\1+", gone)), bytes(a for a, b in zip(x, gone, strict=True) if not b)] += 1
    got = substrings.without_repeated_strings(docs).collect()
    assert Counter((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in got) == want


def test_similar_documents(docs, rows):
    sets = []
    for _, text, _ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if x == group[i] else x for x in group]
    least = defaultdict(lambda: 1 << 63)
    for (doc, _, _), g in zip(rows, group, strict=True):
        least[g] = min(least[g], order(doc))
    own = lambda x: None if x == 1 << 63 else x
    want = Counter((doc, len(s), own(least[g])) for (doc, _, _), s, g in zip(rows, sets, group, strict=True))
    got = similar.similar_documents(docs, size=4, percent=85).collect()
    assert Counter((x.doc_id, x.n_shingles, x.component_id) for x in got) == want


def test_a_large_cluster_has_no_large_group(spark):
    # most near copies have the same first band
    rows = [(i, 1 if i < 5000 else 2, 300, [7 if i % 20 else i]) for i in range(6000)]
    near = spark.createDataFrame(rows, "set long, cluster long, n long, bands array<long>")
    groups = similar._dealt(near).groupBy("cluster", "group").agg(F.sum("n").alias("n"), F.count("*").alias("sets")).collect()
    assert sum(x.sets for x in groups) == 6000
    assert max(x.n for x in groups) < 1.5 * similar.GROUP_TOKENS and len(groups) < 60


def test_links_between_the_groups_of_a_cluster(spark, monkeypatch):
    # made-up copies of one text, each a little different from the one before
    monkeypatch.setattr(similar, "GROUP_TOKENS", 2000)
    rng, text, rows = random.Random(1), [f"w{i}" for i in range(200)], []
    for i in range(150):
        text[rng.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(text)))
    sets = [{tuple(x[j : j + 5]) for j in range(196)} for x in (t.split(" ") for _, t in rows)]
    group = list(range(150))
    for i in range(150):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [group[j] if x == group[i] else x for x in group]
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.component_id for x in got} == {i: min(k for k in range(150) if group[k] == group[i]) for i in range(150)}


@pytest.fixture(scope="module")
def encoded(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for _, text, _ in rows]


def test_token_files_return_what_was_written(spark, docs, rows, encoded, tmp_path):
    token_files.write_corpus(docs, str(tmp_path / "corpus"), end=0)
    got = sorted(token_files.read_corpus(spark, str(tmp_path / "corpus")).collect(), key=lambda x: x.start)
    assert Counter((x.doc_id, bytes(x.ids)) for x in got) == Counter(
        (doc, np.array([*ids, 0], dtype="<u4").tobytes()) for (doc, _, _), ids in zip(rows, encoded, strict=True)
    )
    assert [x.start for x in got] == [0, *np.cumsum([x.n_tokens for x in got])[:-1].tolist()]
    assert [x.doc_id for x in got][1:] == sorted(x[0] for x in rows if x[0] is not None)


def test_elias_fano_finds_each_value():
    values = np.cumsum(np.random.default_rng(1).integers(0, 5000, 1000))
    code = token_files.EliasFano.of(values)
    for wanted in (np.arange(1000), np.array([999, 0, 64, 63])):
        assert (code.select(wanted) == values[wanted]).all()
    assert len(code.low) + len(code.high) < 1000 * 16 // 8


def test_packing_uses_each_token_once(docs, rows, encoded):
    pieces = packing.pack_documents(docs, capacity=256, end=1).collect()
    whole = Counter((doc, zlib.crc32(np.array([*ids, 1], dtype="<u4").tobytes())) for (doc, _, _), ids in zip(rows, encoded, strict=True))
    assert sum(x.length for x in pieces) == sum(len(x) + 1 for x in encoded)
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for x in pieces:
        by_doc[x.doc_id].append(x)
        sequences[x.sequence_id].append(x)
    for doc in (0, 6, 13):
        joined = b"".join(bytes(x.ids) for x in sorted(by_doc[doc], key=lambda x: x.start))
        assert (doc, zlib.crc32(joined)) in whole
    short = 0
    for own in sequences.values():
        own.sort(key=lambda x: x.offset)
        assert [x.offset for x in own] == [0, *np.cumsum([x.length for x in own])[:-1].tolist()]
        assert sum(x.length for x in own) <= 256
        short += 256 - sum(x.length for x in own)
    assert short < 256 + 0.02 * 256 * len(sequences)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:140] = vectors[100]
    table = [(i, x.tolist()) for i, x in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] * 12), (9003, [None] * 12), table[5]]
    table = spark.createDataFrame([*table, *odd], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for x in neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=10).orderBy("rank").collect():
        got[x.query_id].append((x.vec_id, x.score))
    assert set(got) == {*range(0, 3000, 50)}
    found = 0
    for q, near in got.items():
        score = vectors @ vectors[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -score.round(12)))[:10]
        found += len({i for i, _ in near} & {*best.tolist()})
        assert all(abs(score[i] - s) < 1e-9 for i, s in near) and len(near) == 10
    assert found >= 0.95 * 600


@pytest.mark.parametrize("power", [0, -83, 83, -530])
def test_nearest_vectors_of_any_length_with_ties(spark, power):
    # small whole numbers: most scores are shared by many vectors, so ids decide
    rng = np.random.default_rng(6)
    ids, vectors = rng.permutation(4000), rng.integers(-2, 3, (4000, 8)).astype(float)
    table = spark.createDataFrame([(int(i), (x * 2.0**power).tolist()) for i, x in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for x in neighbours.nearest(table, table.where("vec_id % 40 = 0"), k=10).orderBy("rank").collect():
        got[x.query_id].append(x.vec_id)
    place, found = np.argsort(ids), 0
    for q, near in got.items():
        score = vectors[place] @ vectors[place[q]]
        assert [*near] == sorted(near, key=lambda i: (-score[i], i))
        score[q] = -np.inf
        found += len({*near} & {*np.lexsort((np.arange(4000), -score))[:10].tolist()})
    assert len(got) == 100 and found >= 0.97 * 1000


def test_mix_keeps_documents_and_the_limit(docs, rows):
    mixed = mixing.mix_sources(docs, repeats=1.5).collect()
    assert {(x.doc_id, x.text) for x in mixed} == {(a, b) for a, b, _ in rows}
    total, used = Counter(), Counter()
    for _, text, source in rows:
        total[source] += len(words(text))
    for x in mixed:
        used[x.source] += len(words(x.text))
    assert all(total[s] <= used[s] <= 1.5 * total[s] + 1 for s in total)


def test_license_notices(spark):
    texts = ["x y z\nReleased under the MIT license!\nmore", "released under the license of MIT", None, "", "MIT"]
    long = licenses.NOTICES["MIT text"]
    texts += [f"word {long.upper()} word", long.replace("charge", "cost", 1), "word " * 3000 + "Licensed under CC BY-NC 4.0."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(x.doc_id, x.license) for x in licenses.find_notices(table).collect()}
    assert got == {(0, "MIT"), (5, "MIT text"), (7, "CC-BY-NC-4.0")}


def test_notices_equal_brute_force(spark):
    rng = random.Random(9)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    notices = {"A": " ".join(prose(40)), "B": [" ".join(prose(9)), " ".join(prose(300))], "C": " ".join(prose(5))}
    grams = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    texts, want = [], set()
    for i in range(400):
        w = prose(rng.randrange(30))
        for own in rng.sample([notices["A"], *notices["B"], notices["C"]], 2):
            own = own.split()
            w += own[: rng.choice([len(own), int(len(own) * rng.uniform(0.6, 1))])] + prose(3)
        texts.append((i, " ".join(w)))
        for name, wordings in notices.items():
            shares = [len(grams(x.split()) & grams(w)) / len(grams(x.split())) for x in ([wordings] if name != "B" else wordings)]
            if max(shares) >= 0.8:
                want.add((i, name, round(max(shares), 9)))
    got = licenses.find_notices(spark.createDataFrame(texts, "doc_id long, text string"), notices).collect()
    assert {(x.doc_id, x.license, round(x.contained, 9)) for x in got} == want and len(got) == len(want) > 200


def test_short_and_common_notices(spark):
    texts = {
        "// SPDX-License-Identifier: Apache-2.0\nimport x": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "The MIT License (MIT)\n\nCopyright (c) 2015 A. Person": "MIT",
        "To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to Tool.": "CC0-1.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    }
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {(x.doc_id, x.license) for x in licenses.find_notices(docs).collect()}
    assert got == {*enumerate(texts.values())}


def test_license_wordings_and_versions(spark):
    header = (
        "foo is free software; you can redistribute it and/or modify it under the terms of the GNU {0} General Public License as "
        "published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version."
    )
    texts = {
        "Licensed under the MIT License.": {"MIT"},
        "It is licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "under the terms of the GNU General Public License as published by": {"GPL"},
        header.format("", 2): {"GPL", "GPL-2.0"},
        header.format("", 3): {"GPL", "GPL-3.0"},
        header.format("Lesser", "2.1"): {"LGPL-2.1"},
        header.format("Affero", 3): {"AGPL-3.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        licenses.full_texts()["Apache-2.0"].partition("APPENDIX")[0]: {"Apache-2.0"},
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = defaultdict(set)
    for x in licenses.find_notices(table).collect():
        got[x.doc_id].add(x.license)
    assert [got[i] for i in range(len(texts))] == [*texts.values()]


def test_main_text_of_pages(spark):
    # made-up pages of two hosts; the second has no article element
    first = "<html><body><nav><a>Home</a></nav><div class='ad'>buy</div><article><h1>T{0}</h1><p>a &amp;lt; b{0}<p>c\n d<aside>no</aside></article><footer>f</footer>"
    second = "<html><body><div id='top'>x{0}</div><div id='text'><h2>U{0}</h2><p>long text of page {0} with some more words</p></div><div class='comments'><p>me too</p></div></body></html>"
    rows = [(i, f"http://a.example/{i}", first.format(i)) for i in range(4)] + [(i, f"https://b.example/{i}", second.format(i)) for i in range(4, 8)]
    rows += [(8, None, None), (9, "not a url", "just <b>te</b>xt<script>var x = '</p>'</script>"), rows[0]]
    got = {x.page_id: x.text for x in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "T1\n\na &lt; b1\n\nc d"
    assert got[5] == "U5\n\nlong text of page 5 with some more words"
    assert got[8] == "" and got[9] == "just text" and len(got) == 10


def test_elements_around_the_article_are_read():
    # made-up pages: all in one form, a post in a widget, and blocks beside an article
    text = lambda page: [x for x, _ in pages.read_page(page)[0]]
    menu = "<div class='menu'><a>Home</a></div>"
    assert text(f"<form id='aspnetForm'>{menu}<input><article>Short.</article></form><p>A line below the form") == ["Short.", "A line below the form"]
    post = "<h3>Title</h3><p>The post.</p><div class='comments'>A comment longer than the post.</div>"
    assert text(f"<h1>Blog</h1>{menu}<div class='widget Blog'>{post}</div><div class='widget'>Archive</div>") == ["Blog", "Title", "The post."]
    beside = "<div class='related'><article>Another article, with more text</article></div><div class='share'>Share</div>"
    assert text(f"<article>Text <span class='ad'>buy</span> here</article>{beside}") == ["Text here"]


def test_text_that_a_template_repeats_is_left_out(spark):
    # made-up pages, each with a block that has a generated name
    page = "<body><div class='c1'><h2>{0}</h2><p>{1}</p><div class='x7f3'>Read us every day</div></div></body>"
    told = [("Results" if i == 7 else "Summary", f"Text of page {i}.") for i in range(8)]
    rows = [(i, f"http://c.example/{i}", page.format(*x)) for i, x in enumerate(told)]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {x.page_id: x.text for x in got} == {i: "\n\n".join(x) for i, x in enumerate(told)}


def test_short_text_beside_a_long_one_is_kept(spark):
    # made-up pages with a lead and a much longer body
    page = "<body><div class='content'><div class='lead'>{0}</div><div class='body'><p>{1}</p></div></div></body>"
    told = [(f"Lead of page {i}.", f"Long body {i}. " * 20 + "End.") for i in range(8)]
    rows = [(i, f"http://d.example/{i}", page.format(*x)) for i, x in enumerate(told)]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {x.page_id: x.text for x in got} == {i: "\n\n".join(x) for i, x in enumerate(told)}


def test_odd_markup_takes_little_time_and_memory():
    # made-up pages with tags that are cut off or never closed
    odd = {
        "<p>Some text <p " + "x" * 60: ["Some text"],
        "<p>a <b title='it" + " <i x" * 20_000: ["a"],
        "<p>t</p>" + "<a href=\"x' >" * 20_001 + "u": ["t", "u"],
        "<div class='a b'>" * 50_000 + "deep": ["deep"],
        "<font>" * 20_000 + "<li>x</i>" * 20_000: ["x"] * 20_000,
        "<div class='ad'>" * 20_000 + "only text": ["only text"],
        "<div>" * 20_000 + "</p></section>" * 20_000 + "end": ["end"],
    }
    for page, want in odd.items():
        tracemalloc.start()
        start = time.process_time()
        assert [x for x, _ in pages.read_page(page)[0]] == want
        assert time.process_time() - start < 20 and tracemalloc.get_traced_memory()[1] < 100e6
        tracemalloc.stop()


def test_two_pages_share_a_template_but_copies_do_not(spark):
    # made-up pages: two of one host with a common notice, and two copies of which one has a further line
    page = "<body><div class='c'><h2>{0}</h2><p>{1}</p><div class='q'>Read us every day</div></div></body>"
    rows = [(i, f"http://e.example/{i}", page.format(f"Title {i}", f"Some long text of page {i}.")) for i in range(2)]
    copy = "<body><div class='c'><p>One story, told at length.</p></div>{0}</body>"
    rows += [(i, f"http://f.example/{i}", copy.format("<p>More.</p>" if i == 3 else "")) for i in (2, 3)]
    got = {x.page_id: x.text for x in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in (0, 1)] == [f"Title {i}\n\nSome long text of page {i}." for i in range(2)]
    assert got[2] == "One story, told at length." and got[3] == "One story, told at length.\n\nMore."


def test_texts_without_id_are_told_apart(spark):
    # made-up words, of which some have equal 32-bit hashes
    words = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
    pair = words.groupBy(F.hash("text")).agg(F.collect_list("text").alias("own")).where("size(own) > 1").first()["own"]
    table = spark.createDataFrame([(None, x, "s") for x in pair], "doc_id long, text string, source string")
    assert {x.text for x in corpus_pipeline.keep_one_of_similar(spark, table, "").collect()} == {*pair}


def test_equal_rows_share_one_set_of_runs(spark):
    table = repeats.keyed(spark.createDataFrame([(1, "a b c")] * 3, "doc_id long, text string"), "doc_id", "text")
    runs = table.select("key", "version", F.lit(0).alias("start"), F.lit(2).alias("count"))
    assert [len(x.runs) for x in repeats.with_runs(table, runs).collect()] == [1, 1, 1]


def test_mixed_rows_are_stored_in_the_order_of_the_mix(spark):
    table = [(i, f"text {i} of some words", "rare" if i % 10 == 0 else "usual") for i in range(400)]
    table = spark.createDataFrame(table, "doc_id long, text string, source string")
    want = [x.doc_id for x in mixing.mix_sources(table, repeats=2.0).orderBy("position").collect()]
    stored = repeats.kept_table(corpus_pipeline.mix(spark, table, ""), "mixed")
    rows = stored.select("doc_id", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row")).collect()
    got = [x.doc_id for x in sorted(rows, key=lambda x: (x.file, x.row))]
    assert got == want and len(got) > 400
    assert all(a != b for a, b in zip(got, got[1:]))


def test_stages_keep_all_columns_and_whole_documents(spark):
    # made-up texts, with further columns whose names the stages use themselves
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = text(60)
    own = [text(80), f"{text(70)} {passage}", f"\n{passage}", f"{text(55)}\n{passage} {text(5)}", "too short", None, "same " * 99]
    rows = [(i, x, "en", f"s{i % 2}", len(x or ""), f"http://{i}", i, f"p{i}", {"k": i}, True) for i, x in enumerate(own)]
    names = "doc_id long, text string, lang string, source string, n_chars long, url string, n_words int, position string, tags map<string, int>, kept boolean"
    docs = spark.createDataFrame(rows, names)
    good = corpus_pipeline.keep_good(spark, docs, "")
    assert sorted(good.collect()) == rows[:4]
    left = corpus_pipeline.drop_shared_passages(spark, repeats.kept_table(corpus_pipeline.keep_one_of_similar(spark, good, ""), "one"), "")
    found = {x.doc_id: x for x in left.collect()}
    assert left.columns == docs.columns and set(found) == {0, 1, 3}
    assert words(found[3].text) == [x for x in words(own[3]) if x not in words(passage)] and found[3].n_chars == len(found[3].text)
    mixed = corpus_pipeline.mix(spark, repeats.kept_table(left, "left"), "")
    assert mixed.columns == docs.columns and {x.position for x in mixed.collect()} == {"p0", "p1", "p3"}
    packed = corpus_pipeline.pack(spark, repeats.kept_table(mixed, "mixed"), "")
    assert {x.doc_id for x in packed.collect()} == {0, 1, 3}


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    for result in (
        licenses.find_notices(none),
        quality.with_quality(none), passages.without_shared_passages(none), substrings.without_repeated_strings(none),
        similar.similar_documents(none), packing.pack_documents(none), mixing.mix_sources(none),
        pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
    token_files.write_corpus(none, str(tmp_path / "none"))
    assert token_files.read_corpus(spark, str(tmp_path / "none")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0

