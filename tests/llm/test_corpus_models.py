"""Word choice by source, the tree of conversations and the quality model, over small made-up tables with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cartsignal.llm import divergence, prefix_tree, quality_model
from cartsignal.llm.vocabulary import Transducer

SYLLABLES = "an the er Ti on ing ou é nd re ha 日 x".split()


def made_up_word(rng, longest=5):
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, longest)))


def packed(words):
    return np.frombuffer(b"".join(words), dtype=np.uint8), np.cumsum([0, *map(len, words)])


def test_transducer_numbers_words_in_order():
    rng = random.Random(3)
    words = sorted({made_up_word(rng, 9).encode() for _ in range(3000)})
    built = Transducer.of(*packed(words))
    assert len(built.final) < sum(map(len, words)) / 4  # endings are shared
    assert built.ordinals(*packed(words)).tolist() == list(range(len(words)))
    assert built.words(np.arange(len(words))) == words
    others = [b"", b"zz", words[5] + b"q", words[-1][:-1], words[9]]
    place = {w: i for i, w in enumerate(words)}
    assert Transducer.from_row(built.to_row()).ordinals(*packed(others)).tolist() == [place.get(w, -1) for w in others]
    assert Transducer.of(*packed([])).ordinals(*packed([b"a"])).tolist() == [-1]


def expected_divergence(rows, min_docs, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs, uses = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        words = term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update({*words})
        uses[lang or ""][source or ""].update(words)
    out = Counter()
    for lang, by in uses.items():
        kept = {w for w, n in docs[lang].items() if n >= min_docs}

        def shares(count):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        p, q = {s: shares(c) for s, c in by.items()}, shares(sum(by.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // b
        for s in by:
            pairs = [(-sum(far(p[s][w], p[o][w]) for w in kept), o.encode()) for o in by if o != s]
            words = [(-far(p[s][w], q[w]), w.encode()) for w in kept if by[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out.update((lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1))
    return out


def test_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_WORDS", 40)
    monkeypatch.setattr(divergence, "CELLS", 100)
    rng = random.Random(8)
    pool = [made_up_word(rng) for _ in range(400)]
    rows = []
    for i in range(300):
        source = None if i % 50 == 0 else "big" if i % 3 else f"s{i % 7}"
        text = " ".join(rng.choice(pool[i % 5 * 20 :]) + rng.choice(["", ",", "1", "\n"]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "fr", None]), source, text))
    rows += [("en", "blank", None), ("en", "blank", " 12 !"), ("xx", "alone", "a b c"), ("xx", "other", None), rows[3], ("fr", "long", "é" * 5000)]
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("word", F.lit(1)).repartition(5)
    got = divergence.source_divergence(table, min_docs=3, top=20)
    assert Counter(map(tuple, got.collect())) == expected_divergence(rows, 3, 20)
    assert divergence.source_divergence(table.where("false")).count() == 0


def test_shares_of_very_large_counts_are_exact():
    counts, total = np.array([1, 7, 10**14, 2 * 10**14 - 1]), np.int64(2 * 10**14)
    assert divergence._shares(counts, total).tolist() == [1 + 10**9 * int(c) // int(total) for c in counts]


def expected_tree(rows, group, head):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(v)] for c, v in own.items()}
    built = {c: (*own.get(c - c % group, [])[: head(c)], *v[head(c) :]) for c, v in own.items()}
    members, children = defaultdict(set), defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        last = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * last + sum(saved[x] for x in children[node])
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(built[c]) == len(node))
    return Counter(
        (min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(children[k]), leaves[k], saved[k], hashlib.sha256(ends(k).encode()).hexdigest())
        for k, m in members.items()
    )


def test_tree_of_rebuilt_conversations(spark):
    # made-up turns; many conversations begin alike, and one is far longer than the others
    rng = random.Random(6)
    rows = []
    for conv in [*range(3, 700), 5000, 9001]:
        for turn in range(rng.randrange(1, 12)):
            rows.append((conv, turn or None, rng.choice(["user", None]), rng.choice(["Hi", "é?", "", None]) if turn < 3 else f"{rng.randrange(4)}"))
    rows += [(12, 100 + i, "user", f"turn {i % 3}") for i in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x")).repartition(6)
    head = lambda c: zlib.crc32(str(c).encode()) % 9
    got = prefix_tree.prefix_tree(table, base=F.expr("conv_id - conv_id % 5"), head=F.expr("crc32(cast(conv_id AS string)) % 9"))
    assert Counter(map(tuple, got.collect())) == expected_tree(rows, 5, head)
    none = prefix_tree.prefix_tree(table.where("false"), base=F.col("conv_id"), head=F.lit(1))
    assert none.count() == 0


def test_tree_is_built_anew_if_fingerprints_clash(spark, monkeypatch):
    clashing, stored = [], prefix_tree._stored_turns

    def first_without_fingerprints(turns, seed):
        clashing.append(seed)
        found = stored(turns, seed)
        return found if seed else found.withColumns({k: F.lit(0).cast("long") for k in ("a", "b", "skip_a", "skip_b")})

    monkeypatch.setattr(prefix_tree, "_stored_turns", first_without_fingerprints)
    rows = [(c, t, "user", f"{c % 3} {t}") for c in range(9) for t in range(3)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = prefix_tree.prefix_tree(table, base=F.col("conv_id"), head=F.lit(0)).collect()
    assert clashing == [0, 1] and Counter(map(tuple, got)) == expected_tree(rows, 1, lambda c: 0)


def test_quality_is_learnt_from_statistics(spark):
    # made-up texts: good ones are varied, bad ones shout, repeat words or hold symbols
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        words = [made_up_word(rng).lower() for _ in range(rng.randrange(20, 200))]
        bad = i % 4 == 0
        if bad:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "$$$" for w in words], [w for w in words[:9] for _ in range(8)]])
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (None, "a b"), rows[0], (1003, "word " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    known = spark.createDataFrame([*labels[:600], (601, None), (7777, 1)], "doc_id long, quality int")
    got = quality_model.quality_scores(docs, known).collect()
    assert len(got) == len(rows) and all(0 <= x.score <= 1 for x in got)
    held_out = [(x.score >= 0.5) == bool(labels[x.doc_id][1]) for x in got if x.doc_id and 600 <= x.doc_id < 900]
    assert len(held_out) == 300 and np.mean(held_out) > 0.97
    assert {x.score for x in quality_model.quality_scores(docs, known.where("false")).collect()} == {0.5}
    assert quality_model.quality_scores(docs.where("false"), known).count() == 0


def test_rising_means():
    total, count = np.array([1.0, 0, 3, 2, 9]), np.array([2.0, 2, 4, 2, 9])
    assert quality_model.rising_means(total, count).tolist() == [0.25, 0.25, 0.75, 1.0, 1.0]
