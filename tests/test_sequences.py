"""Newest-n events, their gaps and fixed-length sequences against a brute-force pandas version."""

import random
from datetime import datetime, timedelta

import pandas as pd

from cartsignal.operators import sequences
from cartsignal.sources.schemas import ACTIONS_SCHEMA, PRODUCTS_SCHEMA

N = 5


def _rows():
    rnd = random.Random(7)
    base = datetime(2016, 3, 1)
    rows = []
    # a heavy user with far more rows than N, many sharing a second
    for _ in range(300):
        ts = base + timedelta(seconds=rnd.randrange(0, 4000))
        rows.append((1, rnd.choice([10, 11, 12]), ts, rnd.choice([None, 0, 150]), rnd.choice([1, 6]), 8, 5))
    # fully repeated rows and ties on time broken by item, action and module (NULLs last)
    t = base + timedelta(days=3)
    rows += [
        (2, 20, t, None, 1, 8, 7),
        (2, 20, t, None, 1, 8, 7),
        (2, 21, t, 3, 1, 8, 7),
        (2, 21, t, None, 1, 8, 7),
        (2, 20, t - timedelta(seconds=30), 1, 6, 8, 7),
    ]
    # a user with a single row: padded with zero steps
    rows.append((3, 99, base + timedelta(days=5), None, 2, 4, 2))
    return rows


def _brute_latest(rows, n):
    df = pd.DataFrame(rows, columns=[f.name for f in ACTIONS_SCHEMA.fields])
    keys = ["ts", "item_id", "action", "module_id", "category", "brand"]
    # newest first, all keys descending, NULLs last
    df = df.sort_values(keys, ascending=False, na_position="last", kind="mergesort")
    df["rank"] = df.groupby("user_id").cumcount() + 1
    return df[df["rank"] <= n]


def _rank_values(pdf):
    out = {}
    for rec in pdf.itertuples(index=False):
        mod = None if pd.isna(rec.module_id) else int(rec.module_id)
        out[(int(rec.user_id), int(rec.rank))] = (int(rec.item_id), pd.Timestamp(rec.ts), mod, rec.action, rec.category, rec.brand)
    return out


def test_latest_events_match_brute_force_with_a_heavy_user(spark):
    rows = _rows()
    events = spark.createDataFrame(rows, ACTIONS_SCHEMA)
    got = sequences.latest_events(events, N, salts=4).toPandas()
    want = _brute_latest(rows, N)
    assert len(got) == len(want)
    assert _rank_values(got) == _rank_values(want)


def test_gaps_and_fixed_length_sequences(spark):
    rows = _rows()
    events = spark.createDataFrame(rows, ACTIONS_SCHEMA)
    products = spark.createDataFrame([(20, 1, 2, -1, 8, 7)], PRODUCTS_SCHEMA)
    seqs = {r.user_id: r for r in sequences.event_sequences(events, products, N).collect()}
    want = _brute_latest(rows, N)
    end = max(r[2] for r in rows)
    assert sorted(seqs) == [1, 2, 3]
    for user, group in want.groupby("user_id"):
        group = group.sort_values("rank")
        row = seqs[user]
        assert row.seq_len == len(group)
        assert len(row.steps) == N
        prev = None
        for step, rec in zip(row.steps, group.itertuples(index=False)):
            ts = pd.Timestamp(rec.ts).to_pydatetime()
            assert step.item_id == rec.item_id
            assert step.module_id == (-1 if pd.isna(rec.module_id) else int(rec.module_id))
            assert step.seconds_to_end == int((end - ts).total_seconds())
            expected_next = sequences.LAST_GAP if prev is None else int((prev - ts).total_seconds())
            assert step.seconds_to_next == expected_next
            assert (step.a1, step.a2, step.a3) == ((1, 2, -1) if rec.item_id == 20 else (0, 0, 0))
            prev = ts
        for pad in row.steps[len(group):]:
            assert all(v == 0 for v in pad)


def test_one_hot_layout_and_pooled_vectors(spark):
    rows = _rows()
    events = spark.createDataFrame(rows, ACTIONS_SCHEMA)
    products = spark.createDataFrame([(20, 1, 2, -1, 8, 7)], PRODUCTS_SCHEMA)
    seqs = sequences.event_sequences(events, products, N)
    items = spark.createDataFrame([(10, 0), (20, 1)], "value long, index int")
    brands = spark.createDataFrame([(5, 0)], "value long, index int")
    encoded = sequences.encode_sequences(seqs, items, brands)
    widths = sequences.block_widths(2, 1)
    onehot = sum(w for _, w in widths)
    starts = [sum(w for _, w in widths[:i]) for i in range(len(widths))]
    by_user = {r.user_id: r for r in encoded.collect()}
    for r in by_user.values():
        assert r.step_width == onehot + 2
        assert len(r.steps) == r.seq_len
        for step in r.steps:
            # one active slot inside each block, blocks in layout order
            assert len(step.indices) == len(widths)
            for idx, start, (_, width) in zip(step.indices, starts, widths):
                assert start <= idx < start + width
    # user 3's single event: item 99 and brand 2 are outside the vocabularies, category 4 is known
    only = by_user[3].steps[0].indices
    assert only[0] == starts[0] + 2
    assert only[4] == starts[4] + 1
    pooled = {r.user_id: r.pooled for r in sequences.pooled_features(encoded).collect()}
    for user, vec in pooled.items():
        width = by_user[user].step_width
        assert len(vec) == 2 * width
        # the newest step and the weighted mean each hold one 1 per block (gaps aside)
        assert abs(sum(vec[: width - 2]) - len(widths)) < 1e-9
        assert abs(sum(vec[width : 2 * width - 2]) - len(widths)) < 1e-9
