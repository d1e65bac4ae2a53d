"""What jobs shuffle and hold in memory follows the rows they need, not the width of their results or copies of the log."""

import re
from datetime import datetime, timedelta

from cartsignal.functions.frame import Frame
from cartsignal.operators import activity, metrics, sequences, sessions
from cartsignal.operators.replay import Replay
from cartsignal.plans import sequence_jobs
from cartsignal.sources.schemas import ACTIONS_SCHEMA
from cartsignal.streaming import events

START = datetime(2016, 4, 1)


def _log(spark, rows):
    """Events from (user, item, minutes after the start, action)."""
    rows = [(user, item, START + timedelta(minutes=minutes), None, action, 8, 1) for user, item, minutes, action in rows]
    return spark.createDataFrame(rows, ACTIONS_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_counts_hold_only_the_cells_that_a_pair_has(spark):
    log = _log(spark, [(1, 10, 0, 1), (1, 10, 5, 1), (1, 10, 9, 4), (1, 11, 0, 6), (2, 10, 0, 1)])
    found = activity.pair_features(log, log.where("user_id = 1"), Frame.at("2016-04-03", windows=(3, None)), ["counts"])
    rows = {(r.user_id, r.item_id): (r.pair_view_count_3d, r.pair_order_count_all, r.pair_click_count_all) for r in found.collect()}
    assert rows == {(1, 10): (2, 1, 0), (1, 11): (0, 0, 1)}
    assert "pivotfirst" not in _plan(found).lower()


def test_sessions_are_numbered_where_the_events_lie(spark):
    log = _log(spark, [(1, 10, 0, 1), (1, 10, 0, 1), (1, 11, 30, 1), (1, 10, 61, 1), (1, 10, 130, 1), (2, 10, 5, 1)])
    found = sessions.sessionize(log)
    rows = sorted((r.user_id, (r.ts - START).seconds // 60, r.session_id) for r in found.collect())
    assert rows == [(1, 0, 1), (1, 0, 1), (1, 30, 1), (1, 61, 2), (1, 130, 3), (2, 5, 1)]
    assert not re.search(r"hashpartitioning\(user_id#\w+, ts#", _plan(found))


def test_sequence_vectors_are_pooled_without_a_shuffle(spark):
    steps = "user_id long, seq_len int, step_width int, steps array<struct<indices: array<int>, gaps: array<double>>>"
    encoded = spark.createDataFrame([(1, 2, 5, [([0], [0.5, 0.1]), ([2], [0.2, 0.3])]), (2, 1, 5, [([1], [1.0, 0.0])])], steps)
    found = sequences.pooled_features(encoded, decay=0.5)
    rows = {r.user_id: [round(x * 6, 9) for x in r.pooled] for r in found.collect()}
    assert rows == {1: [6, 0, 0, 3, 0.6, 4, 0, 2, 2.4, 1], 2: [0, 6, 0, 6, 0, 0, 6, 0, 6, 0]}
    assert "Exchange" not in _plan(found)


def test_tasks_merge_a_users_sessions_before_the_shuffle(spark, tmp_path):
    _log(spark, [(1, 10, 0, 1), (1, 10, 30, 4), (1, 10, 61, 1), (2, 10, 0, 1)]).write.parquet(f"{tmp_path}/log")
    query = events.run_session_windows(spark, f"{tmp_path}/log", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert "MergingSessions" in query._jsq.explainInternal(False).rpartition("Exchange")[2]
    assert spark.conf.get(events.MERGE_FIRST) == "false"
    found = events.finish_sessions(spark, spark.read.parquet(f"{tmp_path}/log"), f"{tmp_path}/out")
    assert sorted((r.user_id, r.events, r.orders) for r in found.collect()) == [(1, 1, 0), (1, 2, 1), (2, 1, 0)]


def test_pair_features_can_be_built_for_the_listed_pairs_only(spark):
    log = _log(spark, [(1, 10, 0, 1), (1, 11, 0, 6), (2, 10, 0, 1)])
    listed = log.where("user_id = 1 AND item_id = 10")
    found = activity.pair_features(log, listed, Frame.at("2016-04-03", windows=(3,)), ["counts"], by=("user_id", "item_id"))
    assert [(r.user_id, r.item_id, r.pair_view_count_3d) for r in found.collect()] == [(1, 10, 1)]


def test_scores_are_stored_before_their_curve_is_drawn(spark, tmp_path, monkeypatch):
    rows = [(u, [float(u % 2), 1.0], u % 2, "train" if u < 20 else "test") for u in range(40)]
    data = spark.createDataFrame(rows, "user_id long, pooled array<double>, label int, split string")
    plans, auc = [], metrics.roc_auc
    monkeypatch.setattr(metrics, "roc_auc", lambda scored, *args: plans.append(_plan(scored)) or auc(scored, *args))
    sequence_jobs._propensity(spark, data, str(tmp_path))
    assert len(plans) == 5 and not any("UDF" in plan for plan in plans)


def test_newest_events_are_found_with_one_shuffle(spark):
    log = _log(spark, [(1, item, item, 1) for item in range(9)] + [(2, 10, 0, 1)])
    found = sequences.latest_events(log, 3)
    assert sorted((r.user_id, r.rank, r.item_id) for r in found.collect()) == [(1, 1, 8), (1, 2, 7), (1, 3, 6), (2, 1, 10)]
    plan = _plan(found).partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "WindowGroupLimit" in plan.rpartition("Exchange")[2]


def test_steps_are_encoded_in_batches(spark):
    step = (20, 150, 6, 8, None, 3, 0, -1, sequences.LAST_GAP, 0)
    schema = f"user_id long, seq_len int, steps array<{sequences.STEP_TYPE.simpleString()}>"
    known = spark.createDataFrame([(1, 1, [step]), (2, 1, [(30, 400, 9, 4, 5, -1, 1, 2, 0, None)])], schema)
    items, brands = (spark.createDataFrame([(x, 0) for x in values], "value long, index int") for values in ([10, 20], [5]))
    found = sequences.encode_sequences(known, items, brands)
    rows = {r.user_id: (r.step_width, r.steps[0].indices, r.steps[0].gaps) for r in found.collect()}
    assert rows[1] == (40, [1, 5, 14, 20, 24, 28, 33, 34], [1.0, 0.0])
    assert rows[2] == (40, [2, 8, 15, 16, 23, 25, 31, 36], [0.0, None])
    assert "MapInArrow" in _plan(found)


def test_events_are_dealt_to_cutoffs_by_compiled_comparisons(spark):
    log = _log(spark, [(1, 10, 0, 1), (1, 11, 3 * 24 * 60, 4), (2, 10, 9 * 24 * 60, 4)])
    replay = Replay(log, None, [START + timedelta(days=x) for x in (2, 4)], 8)
    found = replay._before(3)
    assert sorted((r.item_id, (r.cutoff - START).days) for r in found.collect()) == [(10, 2), (11, 4)]
    assert sorted((r.item_id, (r.cutoff - START).days) for r in replay.bought().collect()) == [(11, 2)]
    assert "lambdafunction" not in _plan(found) + _plan(replay.bought())


def test_bounds_before_a_cutoff_are_no_calendar_arithmetic_per_row(spark):
    log = _log(spark, [(1, 10, 0, 1), (1, 10, 2 * 24 * 60, 1), (1, 10, 4 * 24 * 60, 1)])
    found = Replay(log, None, [START + timedelta(days=x) for x in (4, 6)], 8).intent_measures()
    assert sorted(((r.cutoff - START).days, r.events3) for r in found.collect()) == [(4, 1), (6, 1)]
    assert not re.search(r"cutoff#\w+ [-+] INTERVAL", _plan(found))
