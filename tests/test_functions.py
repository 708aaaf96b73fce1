"""Column functions: folding, splitting, hours and instants."""

import datetime as dt
import unicodedata

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from wordtide.functions import text as T
from wordtide.functions import times as TM


def one(spark, col, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("x")).first()["x"]


def python_fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if ord(c) < 0x80)


SAMPLES = ["Otávio Ação ß ø 😀", "Eleições2014 #Ação", "naïve café Ångström", "x y", "≠ ǅ Ǆ",
           "ﬁ ① Ⅻ", "Ω Å K", "한국어 漢字", ""]


def test_fold_matches_unicodedata(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = [r["x"] for r in df.select(T.fold_ascii("s").alias("x")).collect()]
    assert got == [python_fold(s) for s in SAMPLES]


@settings(max_examples=30, deadline=None)
@given(st.text(max_size=30))
def test_fold_property(spark, s):
    assert one(spark, T.fold_ascii("s"), s) == python_fold(s)


def test_split_drops_only_trailing_empties(spark):
    assert one(spark, T.tokens("s"), " a  b  ") == ["", "a", "", "b"]
    assert one(spark, T.split_keep_inner("s", "\t"), "a\t\tb\t\t") == ["a", "", "b"]


def test_trim_controls(spark):
    assert one(spark, T.normalize_spaces("s"), "\x01  a   b \r\n") == "a b"
    assert one(spark, T.normalize_spaces("s", squeeze=False), "\x01  a   b \r\n") == "a   b"


def test_alphabetic_rejects_trailing_newline(spark):
    assert one(spark, T.is_alphabetic("s"), "view") is True
    assert one(spark, T.is_alphabetic("s"), "view\n") is False
    assert one(spark, T.is_alphabetic("s"), "view!") is False


def test_hashtags_match_inside_words(spark):
    assert one(spark, T.hashtags(F.lower("s")), "x#A#b #Eleição #a_b") == ["#a", "#b", "#elei", "#a"]


def test_written_hour(spark):
    assert one(spark, TM.written_hour("s"), "Sun Oct  5 21:00:00 +0000 2014") == 21
    assert one(spark, TM.written_hour("s", squeeze=False), "Sun Oct  5 21:00:00 +0000 2014") == 5
    assert one(spark, TM.written_hour("s"), "Wed Oct 15 xx:00:00 +0000 2014") is None
    assert one(spark, TM.written_hour("s"), "Wed Oct 15 24:00:00 +0000 2014") == 24
    assert one(spark, TM.written_hour("s"), "Wed Oct") is None


def test_event_time_applies_offset(spark):
    got = one(spark, TM.post_event_parts("s"), "Thu Oct 16 12:00:00 -0300 2014")
    assert got["event_time"].replace(tzinfo=None) == dt.datetime(2014, 10, 16, 15, 0)
    assert got["local_date"] == dt.date(2014, 10, 16)
    assert one(spark, TM.post_event_time("s"), "Sun Oct  5 21:00:00 +0000 2014") is not None
    assert one(spark, TM.post_event_time("s"), "Wed Feb 30 10:00:00 +0000 2014") is None
    assert one(spark, TM.post_event_time("s"), "Wed Oct 15 24:00:00 +0000 2014") is None


def test_review_date_forms(spark):
    assert one(spark, TM.review_date("s"), "March 3, 2016") == dt.date(2016, 3, 3)
    assert one(spark, TM.review_date("s"), "Jul 4, 2017") == dt.date(2017, 7, 4)
    for bad in ["May  5, 2017", "2017-05-05", "February 30, 2016", "March 03, 2016", "Sept 3, 2016"]:
        assert one(spark, TM.review_date("s"), bad) is None


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2014, 10, 16, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert df.select(TM.utc_date("t")).first()[0] == dt.date(2014, 10, 16)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_typed_time_columns(spark):
    ts = dt.datetime(2014, 10, 5, 21, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "created_at timestamp")
    row = TM.with_year_month(TM.with_day(TM.with_hour(df))).first()
    assert (row["hour"], row["day"], row["year"], row["month"]) == (21, "5", "2014", "October")
    df = spark.createDataFrame([("March 3, 2016",)], "created_at string")
    row = TM.with_year_month(df).first()
    assert (row["year"], row["month"]) == ("2016", "March")


def test_filters(spark):
    from wordtide.operators import filters
    from pyspark.sql import Observation
    df = spark.createDataFrame([("1", None), ("05", "x"), ("31", "y"), ("30", "z")], "day string, t string")
    obs = Observation("m")
    kept = filters.drop_malformed(df, ["t"], obs)
    assert kept.count() == 3 and obs.get["malformed"] == 1
    assert sorted(r["day"] for r in filters.filter_days(df).collect()) == ["1", "30"]
    assert sorted(r["day"] for r in filters.filter_days(df, all_days=True).collect()) == ["05", "1", "30", "31"]
