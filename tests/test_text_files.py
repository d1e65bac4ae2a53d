"""Text files in several encodings: what is written comes back, and tables get their types."""

import datetime

from pyspark.sql import functions as F

from cartsignal.operators.profile import column_figures
from cartsignal.sources import textfiles
from cartsignal.sources.tables import read_users

AGES = ["16-25岁", " 26-35岁 ", 'a "quoted", age', "two\nlines", "two\r\nlines", "a\rb", "\\", '\\"', '"', "😀 15岁以下", "", None, "-1"]


def test_users_survive_any_encoding(spark, tmp_path):
    dates = ["2016-02-01", "2016-02-30", "oops", " ", None, "2016-1-5"]
    rows = [(i, x, None if i % 4 == 0 else i % 3, i % 5, dates[i % 6]) for i, x in enumerate(AGES)]
    users = spark.createDataFrame([*rows, rows[0]], "user_id long, age string, sex int, level int, registered string")
    held, others = textfiles.split_by_encoding(users, ["age", "registered"], "GBK")
    assert [x.age for x in others.collect()] == ["😀 15岁以下"]
    textfiles.write_text(held, str(tmp_path / "gbk"), "GBK")
    textfiles.write_text(others, str(tmp_path / "utf8"), "UTF-8")
    raw = b"".join(x.read_bytes() for x in (tmp_path / "gbk").glob("*.csv"))
    assert "16-25岁".encode("gbk") in raw and "岁".encode() not in raw
    files = [(str(tmp_path / "gbk"), "GBK"), (str(tmp_path / "utf8"), "UTF-8")]
    got = textfiles.import_users(spark, files, str(tmp_path / "typed")).collect()
    valid = lambda text: datetime.date.fromisoformat(text) if text == "2016-02-01" else None
    want = [(i, age or None, sex, level, valid(date)) for i, age, sex, level, date in [*rows, rows[0]]]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, read_users(spark, str(tmp_path / "typed")).collect()), key=str) == sorted(want, key=str)
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_events_come_from_many_files(spark, tmp_path):
    at = lambda text: datetime.datetime.fromisoformat(text)
    rows = [(200001, 7, at("2016-01-31 23:59:59"), None, 1, 8, 214), (200001, 7, at("2016-02-01 00:00:00"), 0, 6, 8, 214)]
    rows = [*rows, rows[1], (2**60 + 1, 9, at("2016-03-13 02:30:00"), 348, 4, 4, 1)]
    names = "user_id long, item_id long, ts timestamp_ntz, module_id int, action int, category int, brand int"
    log = spark.createDataFrame(rows, names)
    text = log.withColumns({"user_id": F.concat(F.col("user_id").cast("string"), F.lit(".0")), "month": F.month("ts")})
    textfiles.write_text(text, str(tmp_path / "log"), "GBK", by=["month"])
    got = textfiles.import_actions(spark, [(str(tmp_path / "log"), "GBK")], str(tmp_path / "typed"))
    assert got.schema == log.schema and sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    figures = {x.column_name: tuple(x)[2:] for x in column_figures(got, "log").collect()}
    assert figures["ts"] == (4, 0, 3, None, "2016-01-31 23:59:59", "2016-03-13 02:30:00")
    assert figures["module_id"] == (4, 1, 2, 348.0, None, None)


def test_numbers_written_as_text(spark):
    texts = ["5", "-5.0", " 7.00 ", "1.5", "x", "", None, "9" * 30]
    table = spark.createDataFrame([(x,) for x in texts], "t string")
    assert [x[0] for x in table.select(textfiles.whole_number("t")).collect()] == [5, -5, 7, None, None, None, None, None]
