"""Wide feature tables, stored tables and threshold sweeps on small tables with known answers."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from cartsignal.functions.frame import Frame
from cartsignal.operators import metrics
from cartsignal.plans import user_jobs
from cartsignal.sources.ingest import export_csv, materialize

VIEW, CART, ORDER = 1, 2, 4
ACTIONS = "user_id long, item_id long, ts timestamp_ntz, module_id int, action int, category int, brand int"
FRAME = Frame.at("2016-04-09", windows=(3, 7, None))


@pytest.fixture(scope="module")
def shop(spark):
    """Two users and three items; item 1 changed its brand once, item 3 is no candidate and has no review."""
    ago = lambda days: datetime.datetime(2016, 4, 9) - datetime.timedelta(days=days)
    events = [
        (1, 1, ago(1), VIEW, 8, 5), (1, 1, ago(2), VIEW, 8, 5), (1, 1, ago(5), CART, 8, 6), (1, 1, ago(6), ORDER, 8, 5),
        (1, 1, ago(20), ORDER, 8, 5), (2, 1, ago(2), VIEW, 8, 5), (2, 2, ago(3), VIEW, 8, 5), (2, 3, ago(40), ORDER, 4, 7),
        (2, 2, ago(-1), ORDER, 8, 5), (3, 2, ago(-1), ORDER, 8, 5), (1, 3, ago(-2), ORDER, 4, 7),
    ]
    rows = [(u, i, ts, None, action, category, brand) for u, i, ts, action, category, brand in events]
    day = datetime.date
    return {
        "shop_actions": spark.createDataFrame(rows, ACTIONS),
        "shop_users": spark.createDataFrame([(1, "26-35岁", 0, 3, "2016-04-01")], "user_id long, age string, sex int, level int, registered string"),
        "shop_products": spark.createDataFrame([(1, 3, 2, -1, 8, 5), (2, 1, 1, 1, 8, 5)], "item_id long, a1 int, a2 int, a3 int, category int, brand int"),
        "item_reviews": spark.createDataFrame(
            [(day(2016, 4, 4), 1, 2, 1, 0.25), (day(2016, 4, 11), 1, 4, 1, 0.9)],
            "snapshot_date date, item_id long, review_bucket int, has_bad int, bad_rate double",
        ),
    }


@pytest.fixture(scope="module")
def parts(shop):
    users = shop["shop_users"].withColumn("registered", F.col("registered").cast("date"))
    return shop["shop_actions"], users, shop["shop_products"], shop["item_reviews"]


def test_user_table_and_labels(spark, shop, tmp_path):
    for name, table in shop.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {x.user_id: x.asDict() for x in user_jobs.user_training_table(spark, str(tmp_path)).collect()}
    assert {u: x["label"] for u, x in got.items()} == {1: 0, 2: 1}  # user 3 has no history, and user 1 bought elsewhere
    assert (got[1]["user_order_count_7d"], got[1]["user_order_count_all"], got[2]["user_order_count_all"]) == (1, 2, 1)
    assert (got[1]["level"], got[1]["reg_within_10d"], got[2]["level"]) == (3, 1, None)


def test_threshold_sweep_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["train", "test"]), rng.randrange(12) / 10, rng.randrange(2)) for _ in range(300)]
    got = metrics.threshold_sweep(spark.createDataFrame(rows, "split string, score double, label int")).collect()
    assert len(got) == 20
    for x in got:
        own = [(score >= x.threshold, label) for split, score, label in rows if split == x.split]
        tp, fp, fn = (own.count(k) for k in ((True, 1), (True, 0), (False, 1)))
        p, r = tp / (tp + fp), tp / (tp + fn)
        assert (x.tp, x.fp, x.fn) == (tp, fp, fn)
        assert [x.precision, x.recall, x.f11, x.f12] == pytest.approx([p, r, 6 * p * r / (5 * r + p), 5 * p * r / (2 * r + 3 * p)])


def test_stored_tables_come_back_whole(spark, tmp_path):
    rows = [(1, "a,b", None), (2, None, 0.5), (2, 'say "x"\nline', 1.0), (None, "", 2.0)]
    table = spark.createDataFrame(rows, "part int, text string, value double")
    stored = materialize(table, f"{tmp_path}/table", ["part"])
    assert stored.schema == table.schema and sorted(map(str, stored.collect())) == sorted(map(str, table.collect()))
    export_csv(table.select("value", "part"), f"{tmp_path}/csv", [F.desc("value")], single_file=True)
    text = spark.read.text(f"{tmp_path}/csv").collect()
    assert [x.value for x in text] == ["value,part", "2.0,", "1.0,2", "0.5,2", ",1"]
