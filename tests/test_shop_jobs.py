"""Replayed recommendations, tastes, encodings, carts and validation on small tables with known answers."""

import datetime
import random

from cartsignal.functions.frame import Frame
from cartsignal.operators import baskets, encoding, labels, validate
from cartsignal.operators.replay import Replay
from cartsignal.plans.shop_jobs import recommend_from, recommend_untouched
from cartsignal.sources.tables import USERS, ShopTables

EVENTS = "user_id long, item_id long, ts timestamp_ntz, module_id int, action int, category int, brand int"


def test_replay_has_a_row_for_each_empty_list(spark):
    none = spark.createDataFrame([], EVENTS)
    users = spark.createDataFrame([], "user_id long, level int, registered date")
    rows = Replay(none, users, [datetime.datetime(2016, 4, 2), datetime.datetime(2016, 4, 9)], 8).scores().collect()
    assert len(rows) == 4 and all(tuple(x)[2:] == (0, 0, 0, 0, 0.0, 0.0, 0.0) for x in rows)


def test_tastes_stay_within_a_group_of_users(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for user in range(300):
        own = rng.sample(range(40), rng.randrange(4, 12))
        rows += [(user * 10**10, 1000 + item + 40 * (user % 2)) for item in own for _ in range(rng.randrange(1, 4))]
    rows += [(77, 1000 + i) for i in range(78)]  # one user has touched all items but two
    got = recommend_untouched(spark.createDataFrame(rows, "user_id long, item_id long"), str(tmp_path), 10).collect()
    touched = {*rows}
    assert not any((x.user_id, x.item_id) in touched for x in got)
    assert sorted(x.item_id for x in got if x.user_id == 77) == [1078, 1079]
    first = [(x.item_id >= 1040) == (x.user_id // 10**10 % 2 == 1) for x in got if x.rank == 1 and x.user_id != 77]
    assert len(first) == 300 and sum(first) >= 270
    by_user = {}
    for x in sorted(got, key=lambda x: (x.user_id, x.rank)):
        by_user.setdefault(x.user_id, []).append((-x.score, x.item_id))
    assert all(x == sorted(x) and len({*x}) == len(x) for x in by_user.values())
    assert sorted(recommend_from(str(tmp_path), 10).collect()) == sorted(got)


def test_tastes_of_nobody(spark, tmp_path):
    assert recommend_untouched(spark.createDataFrame([], "user_id long, item_id long"), str(tmp_path), 10).count() == 0


def test_values_unseen_in_training_match_no_feature(spark):
    names = "k long, brand int, a1 int"
    fitted = encoding.fit_encoding(spark.createDataFrame([(1, 5, 1), (2, 5, -1), (3, 10, None)], names), ["brand", "a1"])
    assert [tuple(x) for x in fitted.orderBy("number").collect()] == [("a1=-1", 0), ("a1=1", 1), ("brand=10", 2), ("brand=5", 3)]
    rows = spark.createDataFrame([(7, 5, 1), (8, 6, 2), (9, 10, 3)], names)
    got = {x.k: (x.features, x.width) for x in encoding.encode(rows, "k", ["brand", "a1"], fitted).collect()}
    assert got == {7: ([1, 3], 4), 8: ([], 4), 9: ([2], 4)}


def test_the_order_of_events_decides_what_stays_in_the_cart(spark):
    at = lambda second: datetime.datetime(2016, 4, 1, 12, 0, second)
    add, remove, order = 2, 3, 4
    stories = {  # item: its actions at seconds, and whether it stays
        1: ([(add, 1)], True),
        2: ([(add, 1), (remove, 2)], False),
        3: ([(add, 1), (remove, 2), (add, 3)], True),
        4: ([(add, 1), (order, 1)], False),
        5: ([(remove, 1), (add, 2), (add, 2)], True),
        6: ([(order, 5)], False),
    }
    rows = [(1, item, at(s), None, a, 8 if item == 3 else 5, 1) for item, (acts, _) in stories.items() for a, s in acts]
    rows += [(2, 1, at(1), None, 1, 8, 1), (3, 1, datetime.datetime(2016, 4, 9), None, add, 8, 1)]
    got = baskets.abandoned_carts(spark.createDataFrame(rows[::-1], EVENTS), Frame.at("2016-04-09"), 8).collect()
    assert {tuple(map(str, x)) for x in got} == {("1", "5", "3", "1", "[1, 3, 5]"), ("2", "0", "0", "0", "[]")}


def test_sixteen_days_cover_the_candidate_pairs(spark, sf001):
    actions, frame = ShopTables(spark, sf001).actions, Frame.at("2016-04-09")
    rows = baskets.candidate_coverage(actions, frame, 8).orderBy("days").collect()
    assert rows[15].candidates == labels.candidate_pairs(actions, frame, 8, 16).count()
    assert all(a <= b for x, y in zip(rows, rows[1:]) for a, b in zip(x, y))


def test_bad_rows_are_set_aside_once(spark, tmp_path):
    rows = [(1, "16-25岁 ", 1, 3, "2016-01-01"), (2, "young", 7, 3, "2016-02-30"), (3, None, None, None, None), (4, "-1", 0, 6, None)]
    rows = [*rows, rows[1]]
    users = spark.createDataFrame(rows, "user_id long, age string, sex int, level int, registered string")
    rules = validate.shop_rules()[USERS]
    clean, bad = validate.quarantine(users, rules, str(tmp_path))
    assert sorted(x.user_id for x in clean.collect()) == [1, 3]
    assert sorted((x.user_id, *x.invalid_columns) for x in bad.collect()) == [(2, "age", "sex", "registered")] * 2 + [(4, "level")]
    assert clean.unionByName(bad.drop("invalid_columns")).exceptAll(users).isEmpty()
    figures = {x.column_name: tuple(x)[2:] for x in validate.validity(clean, bad, USERS, list(rules)).collect()}
    assert figures == {"age": (5, 1, 2), "sex": (5, 1, 2), "level": (5, 1, 1), "registered": (5, 2, 2)}
