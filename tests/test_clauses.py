"""Single clauses of the analyses, on rows made up for each."""

import datetime as dt

import pytest

from tests.conftest import lines_df
from wordtide.plans import countfiles, hashtags, incremental, reviews
from wordtide.sources.reviews import with_review_fields

POST = "1\t{text}\tann\t7\tpt\t0\tweb\tWed Oct 01 {hour}:00:00 +0000 2014\t2014-10-01\t"


def test_review_lines_are_one_object_each(spark):
    lines = ['{"hotelId": 4242, "title": "a"}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1,"a":2}',
             '{"hotelId": 4242.0}', "[1]", ' {"title": "x"} ']
    rows = with_review_fields(lines_df(spark, lines), hotel_id=True).orderBy("line_id").collect()
    assert [r.is_object for r in rows] == [True, False, False, False, True, False, True]
    assert [r.hotel_id for r in rows] == [4242, None, None, None, None, None, None]


def test_nested_keys_may_repeat(spark):
    lines = ['{"title":"a","x":{"k":1,"k":{"j":2,"j":3}},"hotelId":7,"ratings":{"overall":4.5,"overall":4.5}}',
             '{"title":"a","x":{"k":1,"k":2},"title":"b"}', '{"x":[{"k":1,"k":2}],"text":"\\u00e9 {\\"a\\":1}","title":5}',
             '{"x":{"k":1,"k":2}} {"b":1}', '{"x":{"k":1,"k":2},"title":\'a\'}', '{"x":{"k":1,"k":NaN}}',
             '{"text":{"k":1,"k":2},"createdAt":"May 5, 2016"}', '{"x":{"hotelId":5},"hotelId":4242.0}',
             '{"x":{"hotelId":5.0,"hotelId":5.0},"hotelId":4242}', '{"x":{"k":1,"k":2}']
    rows = with_review_fields(lines_df(spark, lines), title=True, text=True, created_at=True, hotel_id=True,
                              rating=True).orderBy("line_id").collect()
    assert [r.is_object for r in rows] == [True, False, True, False, False, False, True, True, True, False]
    assert tuple(rows[0])[-5:] == ("a", None, None, 7, 4.5)
    assert tuple(rows[2])[-5:] == (None, 'é {"a":1}', None, None, None)
    assert (rows[6].text, rows[6].created_at) == (None, "May 5, 2016")
    assert [rows[i].hotel_id for i in (7, 8)] == [None, 4242]


@pytest.mark.parametrize("build, key, want", [
    (lambda df: reviews.review_phrase_ranking(df), "phrase", [("so very good here", 1)]),
    (lambda df: reviews.title_word_ranking(df), "word", [("fine", 1)]),
    (lambda df: reviews.reviews_per_month(df), "month", [("May", 1)]),
])
def test_reviews_with_repeated_nested_keys_count(spark, build, key, want):
    line = '{"title":"Fine","text":"So very good here","createdAt":"May 5, 2016","author":{"location":"a","location":"b"}}'
    repeated = line.replace('"title"', '"text":"x","title"')
    assert [(r[key], r.n) for r in build(lines_df(spark, [line, repeated])).collect()] == want


def test_day_parts_hold_their_hours_only(spark):
    lines = lines_df(spark, [POST.format(text=f"#t{h}", hour=h) for h in (18, 20, 23)])
    parts = spark.createDataFrame([("late", 20, 23), ("never", 24, 30), ("turned", 20, 5)],
                                  "part_name string, first_hour int, last_hour int")
    rows = hashtags.day_part_hashtag_ranking(lines, parts).collect()
    assert [(r.part_name, r.hashtag) for r in rows] == [("late", "#t20"), ("late", "#t23")]


def test_totals_beyond_64_bits_fail(spark):
    lines = spark.createDataFrame([("counts/a/part-r-00000", f"k\t{2**63 - 1}")] * 2, "source_file string, line string")
    with pytest.raises(Exception, match="beyond 64 bits"):
        countfiles.count_file_totals(lines).collect()


def test_a_day_goes_on_after_its_first_commit(spark, tmp_path):
    lines = lines_df(spark, [POST.format(text="#a", hour=10)] * 4)
    noon = dt.datetime(2014, 10, 1, 0, 1, tzinfo=dt.timezone.utc)
    for some in (lines.where(lines.arrived_at <= noon), lines, lines):
        out = incremental.incremental_hashtag_count_merge(some, str(tmp_path))
    assert [(r.hashtag, r.n) for r in out.collect()] == [("#a", 4)]
