"""wordtide: text and time frequency analysis of social posts and reviews on Spark.

The library turns raw landed lines (tab-separated posts, JSON-lines reviews and
saved ``key<TAB>count`` files) into ranked hashtag, phrase, word and activity
tables.  Every analysis is a lazy DataFrame plan built from Spark's built-in
functions, so Catalyst prunes columns, pushes filters to the scan and runs the
counting as a partial plus final hash aggregate.
"""

__version__ = "0.1.0"
