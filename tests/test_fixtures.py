"""Hand-worked inputs and results covering the edge cases of every analysis.

All lines are made up for the tests.  Expected rows are [rendered key, count]
in output order; ties are ordered by key.
"""

from pyspark.sql import functions as F

from tests.conftest import lines_df
from wordtide.plans import countfiles, activity, hashtags, phrases, reviews

POSTS = [
    "1\tDilma vai ao debate hoje #Debate #debate\tx\tx\tx\tx\tx\tWed Oct 15 18:00:00 +0000 2014\t2014-10-15",
    "2\t  DILMA   vai ao debate #Eleições2014 \tx\tx\tx\tx\tx\tWed Oct 15 23:59:59 +0000 2014\t2014-10-15",
    "3\tAécio não vai ganhar #a_b x#y#z\tx\tx\tx\tx\tx\tThu Oct 16 06:00:00 +0000 2014\t2014-10-16",
    "4\tAECIO 😀 vai ganhar #debate\tx\tx\tx\tx\tx\tThu Oct 16 12:00:00 -0300 2014\t2014-10-16",
    "5\tdilma, @dilma #dilma dilma so isso\tx\tx\tx\tx\tx\tThu Oct 16 05:59:59 +0000 2014\t2014-10-16",
    "6\tdilma dilma é a cara #zero\tx\tx\tx\tx\tx\tSun Oct 05 11:59:59 +0000 2014\t2014-10-05",
    "7\t#fim aécio vai ganhar 😀\tx\tx\tx\tx\tx\tFri Oct 31 17:59:59 +0000 2014\t2014-10-31",
    "8\t\"aspas #pad\tx\tx\tx\tx\tx\tSun Oct  5 21:00:00 +0000 2014\t2014-10-05",
    "9\t#debate\tx\tx\tx\tx\tx\tSat Nov 15 18:30:00 +0000 2014\t",
    "10\tdilma vai ao debate",
    "11\t#ruim\tx\tx\tx\tx\tx\tWed Oct 15 xx:00:00 +0000 2014\t2014-10-15",
    "12\t#tarde\tx\tx\tx\tx\tx\tWed Oct 15 24:00:00 +0000 2014\t2014-10-15",
    "13\tsem tag\tx\tx\tx\tx\tx\tWed Oct 15 18:45:00 +0000 2014\t\tx",
    "14\taecio nao vai ganhar\tx\tx\tx\tx\tx\tWed Oct 15 18:10:00 +0000 2014\t2014-10-15",
    "lixo",
]

REVIEWS = [
    '{"title":"Great view","text":"The view is very nice","createdAt":"March 3, 2016"}',
    '{"title":"great GREAT view!","text":"the view is very good.","createdAt":"March 28, 2016"}',
    '{"title":"Très  bon 10","text":"so  very tall ","createdAt":"April 1, 2016"}',
    '{"title":"The view","text":"Wow, 10 out of 10 stars","createdAt":"December 31, 2015"}',
    '{"title":true,"text":"one two three ","createdAt":"January 1, 2018"}',
    '{"text":null,"createdAt":"May  5, 2017"}',
    '{"title":"","text":["a b c d e"],"createdAt":"Jul 4, 2017","extra":{"k":1}}',
    '{"title":"view","createdAt":"2017-05-05"}',
    "not json",
]

COUNTS = ["b\t2", "a\t10", "", "c\t\t3", "d\t1\te\t4", "b\t2"]


def rows(df, template, *cols):
    return [[r["key"], r["n"]] for r in
            df.select(F.format_string(template, *cols).alias("key"), "n").collect()]


def test_night_and_day_parts(spark):
    posts = lines_df(spark, POSTS)
    parts = spark.createDataFrame([("morning", 6, 11), ("afternoon", 12, 17), ("night", 18, 23)],
                                  "part_name string, first_hour int, last_hour int")
    night = rows(hashtags.night_hashtag_ranking(posts), "%s", "hashtag")
    assert night == [["#debate", 3], ["#elei", 1], ["#pad", 1]]
    by_part = hashtags.day_part_hashtag_ranking(posts, parts)
    got = {p: rows(by_part.where(F.col("part_name") == p), "%s", "hashtag")
           for p in ("morning", "afternoon", "night")}
    assert got["morning"] == [["#a", 1], ["#y", 1], ["#z", 1], ["#zero", 1]]
    assert got["afternoon"] == [["#debate", 1], ["#fim", 1]]
    assert got["night"] == night


def test_daily_ranking(spark):
    got = rows(hashtags.daily_hashtag_ranking(lines_df(spark, POSTS)), "%d %s", "day", "hashtag")
    assert got == [["15 #debate", 3], ["15 #elei", 1], ["15 #ruim", 1], ["15 #tarde", 1],
                   ["16 #a", 1], ["16 #debate", 1], ["16 #dilma", 1], ["16 #y", 1], ["16 #z", 1],
                   ["5 #pad", 1]]


def test_daily_ranking_all_days_keeps_padded_and_31(spark):
    got = rows(hashtags.daily_hashtag_ranking_all_days(lines_df(spark, POSTS)), "%d %s",
               "day", "hashtag")
    assert ["5 #zero", 1] in got and ["31 #fim", 1] in got


def test_posts_per_hour_day(spark):
    got = rows(activity.posts_per_hour_day(lines_df(spark, POSTS)), "%d hora(s) do dia %s",
               "hour", "day_label")
    assert got == [["11 hora(s) do dia 2014-10-05", 1], ["12 hora(s) do dia 2014-10-16", 1],
                   ["17 hora(s) do dia 2014-10-31", 1], ["18 hora(s) do dia ", 1],
                   ["18 hora(s) do dia 2014-10-15", 2], ["23 hora(s) do dia 2014-10-15", 1],
                   ["5 hora(s) do dia 2014-10-05", 1], ["5 hora(s) do dia 2014-10-16", 1],
                   ["6 hora(s) do dia 2014-10-16", 1]]


def test_squeezed_hour_reads_padded_day(spark):
    got = rows(activity.posts_per_hour_day_squeezed(lines_df(spark, POSTS)),
               "%d hora(s) do dia %s", "hour", "day_label")
    assert ["21 hora(s) do dia 2014-10-05", 1] in got
    assert not any(k.startswith("5 hora(s) do dia 2014-10-05") for k, _ in got)


def test_keyword_phrases(spark):
    got = rows(phrases.keyword_phrase_ranking(lines_df(spark, POSTS), "dilma"), "%s", "phrase")
    assert got == [["dilma vai ao debate", 3], ["dilma dilma é a", 1], ["dilma é a cara", 1]]


def test_folded_keyword_phrases(spark):
    got = rows(phrases.folded_keyword_phrase_ranking(lines_df(spark, POSTS), "aecio"), "%s",
               "phrase")
    assert got == [["aecio nao vai ganhar", 2], ["aecio  vai ganhar", 1]]


def test_review_phrases(spark):
    got = rows(reviews.review_phrase_ranking(lines_df(spark, REVIEWS)), "%s", "phrase")
    assert got == [["the view is very", 2], ["out of 10 stars", 1], ["so  very tall", 1],
                   ["view is very good.", 1], ["view is very nice", 1]]


def test_title_words(spark):
    got = rows(reviews.title_word_ranking(lines_df(spark, REVIEWS)), "%s", "word")
    assert got == [["great", 3], ["view", 3], ["bon", 1], ["the", 1]]


def test_reviews_per_month(spark):
    got = rows(reviews.reviews_per_month(lines_df(spark, REVIEWS)), "%d %s", "year", "month")
    assert got == [["2015 December", 1], ["2016 April", 1], ["2016 March", 2], ["2017 Jul", 1]]


def test_count_table_ranking(spark):
    df = lines_df(spark, COUNTS).withColumn("source_file", F.lit("counts/x/part-r-00000"))
    got = rows(countfiles.count_table_ranking(df), "%s", "key")
    assert got == [["a", 10], ["e", 4], ["c", 3], ["b", 2], ["b", 2], ["d", 1]]


def test_count_file_totals_merge_and_reject(spark):
    df = lines_df(spark, COUNTS + ["k\tnot-a-number", "lonely", "a\t99999999999999999999"])
    df = df.withColumn("source_file", F.lit("counts/x/part-r-00000"))
    from pyspark.sql import Observation
    obs = Observation("rejects")
    got = {r["key"]: (r["n"], r["pairs"])
           for r in countfiles.count_file_totals(df, observation=obs).collect()}
    assert got == {"a": (10, 1), "b": (4, 2), "c": (3, 1), "d": (1, 1), "e": (4, 1)}
    assert obs.get["rejected"] == 3
