"""Patterns as features, drift of features, credited modules and training pairs of many weeks, on small tables with known answers."""

import datetime
import math
import random

from cartsignal.functions.frame import Frame
from cartsignal.operators import drift, journeys, patterns

EVENTS = "user_id long, item_id long, ts timestamp_ntz, module_id int, action int, category int, brand int"
PRODUCTS = "item_id long, a1 int, a2 int, a3 int, category int, brand int"
NOON = datetime.datetime(2016, 4, 1, 12)


def test_sessions_match_sets_in_order(spark):
    rows = [(1, [[1, 2], [4]]), (2, [[4], [1, 2]]), (3, [[1, 2, 4]]), (4, [[1], [2], [1], [4]]), (5, [[1, 2], [1, 2]])]
    users = spark.createDataFrame(rows, "user_id long, sessions array<array<int>>")
    listed = {"1+2>4": [[1, 2], [4]], "1>1": [[1], [1]], "1>2>4": [[1], [2], [4]], "4": [[4]]}
    table = spark.createDataFrame([*listed.items()], "pattern string, sets array<array<int>>")
    got = {x.user_id: x.patterns for x in patterns.matched_patterns(users, table).collect()}
    assert got == {1: ["1+2>4", "4"], 2: ["4"], 3: ["4"], 4: ["1>1", "1>2>4", "4"], 5: ["1>1"]}


def test_a_pattern_is_frequent_from_the_exact_share_on(spark):
    # 7 of 140 users are 5 %, though 0.05 * 140 is more than 7 in floating point
    rows = [(i, [[1]] + ([[2]] if i < 7 else [[3]] if i < 13 else [])) for i in range(140)]
    users = spark.createDataFrame(rows, "user_id long, sessions array<array<int>>")
    assert {x.pattern for x in patterns.frequent_patterns(users).collect()} == {"1", "2", "1>2"}


def test_no_users_have_no_patterns(spark):
    users = patterns.session_sequences(spark.createDataFrame([], EVENTS), Frame.at("2016-04-09"), 8)
    found = patterns.frequent_patterns(users)
    none = spark.createDataFrame([], "user_id long, label int")
    assert patterns.pattern_lift(patterns.matched_patterns(users, found), none).count() == 0


def test_modules_of_the_first_and_last_click(spark):
    at = lambda second: NOON + datetime.timedelta(seconds=second)
    click, order = 6, 4
    rows = [(1, 1, at(s), m, click, 8, 1) for s, m in ((0, 30), (0, 20), (5, 10), (9, 40))]
    rows += [(1, 1, at(s), None, order, 8, 1) for s in (5, 7)]  # a click in the second of the order counts, a later one does not
    rows += [(1, 2, at(3), None, order, 8, 1), (2, 1, at(3), None, click, 8, 1), (2, 1, at(4), 10, click, 8, 1)]
    got = {tuple(x) for x in journeys.module_attribution(spark.createDataFrame([*rows, rows[0], rows[4]], EVENTS)).collect()}
    assert got == {(10, 2, 2, 2, 0), (20, 1, 1, 0, 2), (30, 1, 1, 0, 0), (40, 1, 1, 0, 0), (None, 0, 0, 1, 1)}


def test_stability_equals_brute_force(spark):
    rng = random.Random(2)
    value = lambda shift: rng.choice([None, 0.0, 0.0, round(rng.gauss(shift, 1), 1)])
    sides = [{"a": [value(0) for _ in range(500)], "b": [None] * 500}, {"a": [value(1) for _ in range(300)], "b": [1.0] * 300}]
    sides[0]["c"], sides[1]["c"] = [float(i % 2) for i in range(500)], [float(i % 3) for i in range(300)]
    tables = [
        drift.value_counts(spark.createDataFrame([*zip(*x.values(), [1] * len(x["a"]), strict=True)], "a double, b double, c double, w int"), [*x], "w")
        for x in sides
    ]
    got = {x.feature: x for x in drift.stability(*tables, ["a", "b", "c"]).collect()}
    for name in "abc":
        known = sorted(x for x in sides[0][name] if x is not None)
        cuts = sorted({next(v for i, v in enumerate(known, 1) if 10 * i >= k * len(known)) for k in range(1, 10)}) if known else []
        place = lambda x: None if x is None else sum(c < x for c in cuts)
        psi = 0
        for one in {None, *range(len(cuts) + 1)}:
            p, q = (sum(place(x) == one for x in side[name]) / len(side[name]) or 0.0001 for side in sides)
            psi += (q - p) * math.log(q / p)
        assert tuple(got[name])[1:5] == (500, 300, sides[0][name].count(None), sides[1][name].count(None))
        assert math.isclose(got[name].psi, psi, rel_tol=1e-9, abs_tol=1e-12)
    empty = drift.stability(tables[0], tables[1].where("false"), ["a"]).first()
    assert (empty.train_pairs, empty.score_pairs, empty.psi) == (500, 0, None)
    assert tuple(drift.stability(*[x.where("false") for x in tables], ["a"]).first()) == ("a", 0, 0, 0, 0, None)
