"""Wide feature families against a brute-force pandas computation on the small odd tables.

The tables with NULLs, repeated rows and repeated keys are small enough to
compute every windowed count directly; each Spark column is compared with it.
"""

import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from cartsignal.plans import item_jobs, label_jobs, user_jobs

CUTOFF = datetime(2016, 4, 9)
TARGET = 8
ACTIONS = {"view": 1, "cart": 2, "uncart": 3, "order": 4, "follow": 5, "click": 6}
DAYPARTS = {"p0208": range(2, 9), "p0912": range(9, 13), "p1318": range(13, 19), "p1901": [19, 20, 21, 22, 23, 0, 1]}


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.fixture(scope="module")
def history(odd):
    df = pd.read_parquet(os.path.join(odd, "shop_actions.parquet"))
    df["ts"] = pd.to_datetime(df["ts"])
    return df[df["ts"] < CUTOFF].copy()


def _in_window(df, days):
    return df if days is None else df[df["ts"] >= CUTOFF - timedelta(days=days)]


def _label(days):
    return "all" if days is None else f"{days}d"


def _close(got, want):
    if want is None or (isinstance(want, float) and np.isnan(want)):
        return got is None or (isinstance(got, float) and np.isnan(got))
    return got is not None and abs(float(got) - float(want)) <= 1e-9 * max(1.0, abs(float(want)))


def test_item_daypart_counts_and_shares(spark, odd, history):
    counts = {r["item_id"]: r.asDict() for r in item_jobs.daypart_counts(spark, odd).collect()}
    shares = {r["item_id"]: r.asDict() for r in item_jobs.daypart_shares(spark, odd).collect()}
    assert set(counts) == set(history["item_id"])
    checked = 0
    for days in (3, 7, 15, None):
        win = _in_window(history, days)
        wh = win["ts"].dt.hour
        for name, code in ACTIONS.items():
            per_action = win[win["action"] == code].groupby("item_id").size()
            for part, hrs in DAYPARTS.items():
                n = win[(win["action"] == code) & wh.isin(hrs)].groupby("item_id").size()
                for item in counts:
                    want = int(n.get(item, 0))
                    col = f"item_{name}_{part}_count_{_label(days)}"
                    assert counts[item][col] == want, (col, item)
                    den = int(per_action.get(item, 0))
                    share = shares[item][f"item_{name}_{part}_share_{_label(days)}"]
                    assert _close(share, want / den if den else None), (col, item)
                    checked += 1
    assert checked > 0


def test_user_scope_weekday_mix(spark, odd, history):
    mix = {r["user_id"]: r.asDict() for r in user_jobs.scope_weekday_mix(spark, odd).collect()}
    assert set(mix) == set(history["user_id"])
    total = history.groupby("user_id").size()
    # 0 = Sunday ... 6 = Saturday
    wd = (history["ts"].dt.dayofweek + 1) % 7
    history = history.assign(_wd=wd)
    for days in (3, 7, 60):
        win = _in_window(history, days)
        for scope, in_scope in (("target", win["category"] == TARGET), ("other", win["category"] != TARGET)):
            for d in range(7):
                n = win[in_scope & (win["_wd"] == d)].groupby("user_id").size()
                for user in mix:
                    want = int(n.get(user, 0))
                    assert mix[user][f"user_{scope}_wd{d}_{days}d_count"] == want
                    assert _close(mix[user][f"user_{scope}_wd{d}_{days}d_share"], want / total[user])


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_item_features_count_users_and_buyers(spark, odd, history):
    rows = _rows(item_jobs.entity_features(spark, odd), "item_id")
    assert set(rows) == {(i,) for i in history["item_id"]}
    for days in (3, 60, None):
        win = _in_window(history, days)
        users = {a: win[win["action"] == code].groupby("item_id")["user_id"].nunique() for a, code in ACTIONS.items()}
        anyone = win.groupby("item_id")["user_id"].nunique()
        for (item,), row in rows.items():
            n = {a: int(users[a].get(item, 0)) for a in ACTIONS}
            everyone = int(anyone.get(item, 0))
            for a in ACTIONS:
                assert row[f"item_{a}_users_{_label(days)}"] == n[a]
                assert _close(row[f"item_{a}_user_share_{_label(days)}"], n[a] / everyone if everyone else None)
            for a in set(ACTIONS) - {"order"}:
                assert _close(row[f"item_order_users_per_{a}_{_label(days)}"], n["order"] / n[a] if n[a] else None)


@pytest.mark.parametrize("job, key", [(item_jobs.brand_features, "brand"), (item_jobs.category_features, "category")])
def test_brand_and_category_features_count_events(spark, odd, history, job, key):
    rows = {k: v for (k,), v in _rows(job(spark, odd), key).items() if k is not None}
    assert set(rows) == set(history[key].dropna())
    size = history.groupby(key).size()
    for days in (7, None):
        win = _in_window(history, days)
        for a, code in ACTIONS.items():
            n = win[win["action"] == code].groupby(key).size()
            for k, row in rows.items():
                assert row[f"{key}_{a}_count_{_label(days)}"] == n.get(k, 0)
                assert _close(row[f"{key}_{a}_share_{_label(days)}"], n.get(k, 0) / size[k])


def test_pair_features_count_events_of_the_cohort(spark, odd, history):
    rows = _rows(label_jobs.pair_features(spark, odd), "user_id", "item_id")
    log = pd.read_parquet(os.path.join(odd, "shop_actions.parquet"))
    later = log[(log["ts"] >= CUTOFF) & (log["ts"] < CUTOFF + timedelta(days=5)) & (log["category"] == TARGET)]
    events = history[history["user_id"].isin(later["user_id"])]
    assert set(rows) == set(zip(events["user_id"], events["item_id"]))
    for days in (3, None):
        win = _in_window(events, days)
        n = win.groupby(["user_id", "item_id", "action"]).size().to_dict()
        for pair, row in rows.items():
            for a, code in ACTIONS.items():
                assert row[f"pair_{a}_count_{_label(days)}"] == n.get((*pair, code), 0)


def test_user_table_counts_actions_dayparts_and_sessions(spark, odd, history):
    rows = {u: row for (u,), row in _rows(user_jobs.user_feature_table(spark, odd), "user_id").items()}
    assert set(rows) == set(history["user_id"])
    events = history.sort_values(["user_id", "ts"])
    new = (events["ts"] - events.groupby("user_id")["ts"].shift()) > timedelta(minutes=30)
    events = events.assign(session=new.groupby(events["user_id"]).cumsum(), weekday=(events["ts"].dt.dayofweek + 1) % 7)
    for days in (3, 45):
        win = _in_window(events, days)
        sessions = win.groupby("user_id")["session"].nunique()
        for scope, inside in (("target", win["category"] == TARGET), ("other", win["category"].notna() & (win["category"] != TARGET))):
            part = win[inside]
            kinds = {f"{a}_": part["action"] == code for a, code in ACTIONS.items()}
            hours = {f"{p}_": part["ts"].dt.hour.isin(hrs) for p, hrs in DAYPARTS.items()}
            weekdays = {f"wd{d}_": part["weekday"] == d for d in range(7)}
            for name, cond in (kinds | hours).items():
                n = part[cond].groupby("user_id").size()
                for user, row in rows.items():
                    assert row[f"user_{scope}_{name}{days}d_count"] == n.get(user, 0)
            for name, cond in ({"": part["ts"].notna()} | hours | weekdays).items():
                n = part[cond].groupby("user_id")["session"].nunique()
                for user, row in rows.items():
                    assert row[f"user_{scope}_sessions_{name}{days}d_count"] == n.get(user, 0)
                    want = n.get(user, 0) / sessions[user] if user in sessions else None
                    assert _close(row[f"user_{scope}_sessions_{name}{days}d_share"], want)


def test_every_user_is_in_one_half_and_the_balance_adds_up(spark, odd, history):
    halves = label_jobs.train_test_split(spark, odd).collect()
    assert sorted(r.user_id for r in halves) == sorted(set(history["user_id"]))
    assert {r.split for r in halves} == {"train", "test"}
    pairs = label_jobs.pair_labels(spark, odd).collect()
    balance = {r.split: r for r in label_jobs.label_balance(spark, odd).collect()}
    assert (balance["all"].rows, balance["all"].positives) == (len(pairs), sum(r.label for r in pairs))
    for column in ("rows", "positives", "negatives"):
        assert balance["all"][column] == balance["train"][column] + balance["test"][column]
