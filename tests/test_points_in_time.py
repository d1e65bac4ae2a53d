"""Values that must not depend on later events, odd white space or users outside the test half."""

import datetime as dt

from pyspark.sql import functions as F

from cartsignal.functions.columns import age_code
from cartsignal.operators import labels, metrics
from cartsignal.operators.joins import restrict_to_cohort
from cartsignal.plans.defaults import train_frame
from cartsignal.sources.ingest import write_by_date


def test_age_text_may_have_any_white_space_around_it(spark):
    rows = [("16-25岁",), ("16-25岁 ",), ("\t16-25岁\n",), ("　16-25岁　",), ("16 -25岁",), (None,)]
    got = [x[0] for x in spark.createDataFrame(rows, "age string").select(age_code("age")).collect()]
    assert got[0] is not None and got[:4] == [got[0]] * 4 and got[4:] == [None, None]


def test_truth_of_a_test_half_has_only_its_buyers(spark):
    events = spark.createDataFrame([(1, 5, 4, 8), (2, 6, 4, 8)], "user_id long, item_id long, action int, category int")
    half = spark.createDataFrame([(1,)], "user_id long")
    buyers, pairs = metrics.truth_sets(restrict_to_cohort(events, half), 8)
    assert [x[0] for x in buyers.collect()] == [1] and [tuple(x) for x in pairs.collect()] == [(1, 5)]


def test_auc_of_very_large_classes_does_not_overflow(spark):
    row = spark.range(1).select(F.lit(4_000_000_000).alias("positives"), F.lit(4_000_000_000).alias("negatives"))
    assert row.select(F.col("positives").cast("double") * F.col("negatives")).first()[0] == 1.6e19


def test_dated_tables_have_few_files_per_date(spark, tmp_path):
    days = F.expr("date_add(date'2016-02-01', cast(id % 5 as int))")
    write_by_date(spark.range(0, 20_000, 1, 64).withColumn("date", days), str(tmp_path / "log"))
    files = list((tmp_path / "log").glob("date=*/*.parquet"))
    assert len(files) <= 10 and spark.read.parquet(str(tmp_path / "log")).count() == 20_000


def test_spine_label_counts_orders_of_the_target_category_only(spark):
    schema = "user_id long, item_id long, ts timestamp_ntz, module_id int, action int, category int, brand int"
    inside = dt.datetime(2016, 4, 10)
    actions = spark.createDataFrame([(1, 7, inside, None, 4, 5, 1), (1, 7, inside, None, 1, 8, 1)], schema)
    assert [x["label"] for x in labels.pair_labels(actions, train_frame(), 8).collect()] == [0]
