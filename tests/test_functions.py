"""Column expressions: topics, name keys, offsets, local hours, calendar, country aliases."""

import datetime as dt

from pyspark.sql import functions as F

from supportlake.functions.countries import alias_code
from supportlake.functions.text import name_key, normalise, blank_to_null
from supportlake.functions.timefmt import day_name, hours_between, is_weekend, local_hour, month_name, utc_offset_hours
from supportlake.functions.topics import primary_topic, topic_category


def test_topics_use_two_independent_orders(spark):
    df = spark.createDataFrame([("commitment,onboarding",), ("accounting",), ("KYC",), (None,), ("",)], "tags string")
    got = [tuple(r) for r in df.select(primary_topic("tags"), topic_category("tags")).collect()]
    assert got == [("commitment", "compliance"), ("account", "platform"), ("other", "other"),
                   ("other", "other"), ("other", "other")]


def test_name_key_drops_one_leading_title(spark):
    names = ["DR. Ann Lee", "Dr.Ann Lee", "Prof Dr Ann Lee", "Drew Lee", "Mrs\tAnn Lee", "  ", None, "Miss Ann"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(name_key("n")).collect()]
    assert got == ["ann lee", "dr.ann lee", "dr ann lee", "drew lee", "ann lee", None, None, "ann"]


def test_trimming_keeps_tabs(spark):
    df = spark.createDataFrame([("  A\tB  ",), ("   ",)], "s string")
    got = [tuple(r) for r in df.select(normalise("s"), blank_to_null("s")).collect()]
    assert got == [("a\tb", "A\tB"), ("", None)]


def test_utc_offsets(spark):
    zones = ["UTC", "UTC+05:45", "UTC-03:30", "UTC+05", "GMT+2", "UTC+ab:00", "", None, "n/a"]
    df = spark.createDataFrame([(z,) for z in zones], "z string")
    got = [r[0] for r in df.select(utc_offset_hours("z")).collect()]
    assert got == [0.0, 5.75, -3.5, None, None, None, None, None, None]


def test_local_hour_rounds_half_away_from_zero(spark):
    rows = [(dt.datetime(2024, 1, 1, 23, 10), 5.5), (dt.datetime(2024, 1, 1, 0, 10), 4.5),
            (dt.datetime(2024, 1, 1, 1, 0), -3.5), (dt.datetime(2024, 1, 1, 1, 0), None)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, off double")
    assert [r[0] for r in df.select(local_hour("ts", "off")).collect()] == [5, 5, 21, None]


def test_calendar_names_are_padded(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 3, 12, 0),)], "ts timestamp_ntz")
    r = df.select(day_name("ts"), month_name("ts"), is_weekend("ts")).first()
    assert tuple(r) == ("Sunday   ", "March    ", True)


def test_hours_between_can_be_negative(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1, 12)), (dt.datetime(2024, 1, 1), None)],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(hours_between("a", "b")).collect()] == [-12.0, None]


def test_alias_rules(spark):
    texts = ["Korea", "Korea (Democratic People's Republic of)", "China, Macao SAR", "Laos", "Atlantis",
             " congo ", "Republic of the Congo"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(alias_code("t")).collect()] == ["KOR", "PRK", "MAC", "LAO", None, "COG", "COG"]


def test_no_python_udfs_in_expressions(spark):
    df = spark.createDataFrame([("a",)], "t string").select(primary_topic("t"), name_key("t"), alias_code("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
