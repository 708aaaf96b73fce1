"""Ready-made jobs over a landing folder.

Each function takes a SparkSession and the folder holding the landed tables
(``post_lines``, ``review_lines``, ``count_lines``, ``day_parts`` and
``watch_terms``, one Parquet table each) and returns the analysis as a lazy
DataFrame.  Nothing runs until the caller writes or collects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans import (activity, approx, archive, audit, authors, countfiles, graphs, hashtags,
                            incremental, landing, models, phrases, replies, reviews, wordscores)
from wordtide.sources.tables import (day_parts, post_lines, review_lines, saved_count_lines,
                                     thread_lines, watch_terms)


# Hashtags -------------------------------------------------------------------

def night_hashtag_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags of posts written at hours 18-23, ranked."""
    return hashtags.night_hashtag_ranking(post_lines(spark, root))


def day_part_hashtag_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags ranked per named part of the day."""
    return hashtags.day_part_hashtag_ranking(post_lines(spark, root), day_parts(spark, root))


def daily_hashtag_ranking(spark: SparkSession, root: str) -> DataFrame:
    """(day of month, hashtag) ranking with the string day match '1'-'30'."""
    return hashtags.daily_hashtag_ranking(post_lines(spark, root))


def daily_hashtag_ranking_all_days(spark: SparkSession, root: str) -> DataFrame:
    """(day of month, hashtag) ranking with days read as numbers 1-31."""
    return hashtags.daily_hashtag_ranking_all_days(post_lines(spark, root))


def hashtag_ranking_any_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags of all posts with a valid written hour, ranked."""
    return hashtags.hashtag_ranking_any_hour(post_lines(spark, root))


def folded_hashtag_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags matched on accent-folded text, ranked."""
    return hashtags.folded_hashtag_ranking(post_lines(spark, root))


def deduplicated_hashtag_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags ranked over first deliveries only."""
    return hashtags.deduplicated_hashtag_ranking(post_lines(spark, root))


def hashtag_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag occurrences per written hour."""
    return hashtags.hashtag_hour_profile(post_lines(spark, root))


def hashtag_top_k_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used hashtags of each day label."""
    return hashtags.hashtag_top_k_per_day(post_lines(spark, root))


def hashtag_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily hashtag counts next to the previous day's."""
    return hashtags.hashtag_daily_trend(post_lines(spark, root))


def hashtag_reach(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences, posts and distinct authors per hashtag."""
    return hashtags.hashtag_reach(post_lines(spark, root))


def hashtag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First creation instant and post count of each hashtag."""
    return hashtags.hashtag_first_seen(post_lines(spark, root))


def hashtag_cooccurrence_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Posts per pair of hashtags used together."""
    return hashtags.hashtag_cooccurrence_pairs(post_lines(spark, root))


def late_tolerant_hourly_hashtag_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly hashtag windows of creation time, posts over six hours late dropped."""
    return hashtags.late_tolerant_hourly_hashtag_windows(post_lines(spark, root))


def trending_hashtag_windows(spark: SparkSession, root: str) -> DataFrame:
    """Top ten hashtags of each three-hour window, advancing hourly."""
    return hashtags.trending_hashtag_windows(post_lines(spark, root))


# Activity -------------------------------------------------------------------

def posts_per_hour_day(spark: SparkSession, root: str) -> DataFrame:
    """Posts per written hour and day label (time only trimmed)."""
    return activity.posts_per_hour_day(post_lines(spark, root))


def posts_per_hour_day_squeezed(spark: SparkSession, root: str) -> DataFrame:
    """Posts per written hour and day label (time spaces collapsed)."""
    return activity.posts_per_hour_day_squeezed(post_lines(spark, root))


def weekday_hour_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts per written weekday and hour."""
    return activity.weekday_hour_activity(post_lines(spark, root))


def post_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Creation instant, local date and label check of each post line."""
    return activity.post_event_times(post_lines(spark, root))


def posts_per_utc_hour(spark: SparkSession, root: str) -> DataFrame:
    """Posts per UTC hour of creation."""
    return activity.posts_per_utc_hour(post_lines(spark, root))


def post_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Rows per arrival day and lateness bucket."""
    return activity.post_arrival_lateness(post_lines(spark, root))


def hourly_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """(day label, hour) cells far from the hour's median volume."""
    return activity.hourly_volume_anomalies(post_lines(spark, root))


# Keyword phrases ------------------------------------------------------------

def keyword_phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Phrases led by 'ravena', ranked."""
    return phrases.keyword_phrase_ranking(post_lines(spark, root))


def folded_keyword_phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Phrases led by 'otavio' in folded text, ranked."""
    return phrases.folded_keyword_phrase_ranking(post_lines(spark, root))


def keyword_phrase_ranking_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Phrases led by 'ravena', ranked per day label."""
    return phrases.keyword_phrase_ranking_by_day(post_lines(spark, root))


def watch_term_phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Phrases led by each followed post keyword."""
    return phrases.watch_term_phrase_ranking(post_lines(spark, root), watch_terms(spark, root))


def keyword_mentions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mentions of each followed keyword per day label."""
    return phrases.keyword_mentions_per_day(post_lines(spark, root), watch_terms(spark, root))


def keyword_cooccurring_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags of posts mentioning each followed keyword."""
    return phrases.keyword_cooccurring_hashtags(post_lines(spark, root), watch_terms(spark, root))


# Reviews --------------------------------------------------------------------

def review_phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetic-led four-token review phrases, ranked."""
    return reviews.review_phrase_ranking(review_lines(spark, root))


def review_ngram_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetic-led two-token review phrases, ranked."""
    return reviews.review_ngram_ranking(review_lines(spark, root))


def review_phrase_ranking_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Review phrases ranked per creation year."""
    return reviews.review_phrase_ranking_by_year(review_lines(spark, root))


def title_word_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetic review title words, ranked."""
    return reviews.title_word_ranking(review_lines(spark, root))


def title_words_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Title words ranked per creation year."""
    return reviews.title_words_per_year(review_lines(spark, root))


def title_word_top_k_per_hotel(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used title words of each hotel."""
    return reviews.title_word_top_k_per_hotel(review_lines(spark, root))


def reviews_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per year (2015-2017) and month token."""
    return reviews.reviews_per_month(review_lines(spark, root))


def reviews_per_month_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per year and month token, every year."""
    return reviews.reviews_per_month_all_years(review_lines(spark, root))


def review_event_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of each review's written creation date."""
    return reviews.review_event_dates(review_lines(spark, root))


def reviews_per_hotel_month(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per hotel and calendar month."""
    return reviews.reviews_per_hotel_month(review_lines(spark, root))


def review_keyword_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Phrases led by each followed review keyword."""
    return reviews.review_keyword_phrases(review_lines(spark, root), watch_terms(spark, root))


# Landing --------------------------------------------------------------------

def post_landing_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed post table of the lines that carry a text field."""
    return landing.post_landing_parse(post_lines(spark, root))


def review_landing_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed review table of the lines that are strict JSON objects."""
    return landing.review_landing_parse(review_lines(spark, root))


def post_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each post file position."""
    return landing.line_dedup(post_lines(spark, root))


def review_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each review file position."""
    return landing.line_dedup(review_lines(spark, root))


def post_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Post lines failing each validity check."""
    return landing.post_reject_report(post_lines(spark, root))


def review_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Review lines failing each validity check."""
    return landing.review_reject_report(review_lines(spark, root))


def folded_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Accent-folded copy of every post text."""
    return landing.folded_post_text(post_lines(spark, root))


# Saved count files ----------------------------------------------------------

def count_table_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every saved (key, count) pair by descending count."""
    return countfiles.count_table_ranking(saved_count_lines(spark, root))


def count_file_totals(spark: SparkSession, root: str) -> DataFrame:
    """Merged totals per analysis and key of the saved count files."""
    return countfiles.count_file_totals(saved_count_lines(spark, root))


# Approximate ----------------------------------------------------------------

def approx_distinct_hashtags_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hashtags per day label."""
    return approx.approx_distinct_hashtags_per_day(post_lines(spark, root))


def approx_distinct_authors_per_hashtag(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per hashtag."""
    return approx.approx_distinct_authors_per_hashtag(post_lines(spark, root))


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter hashtags with estimated counts."""
    return approx.approx_top_hashtags(post_lines(spark, root))


def approx_review_phrase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequent review phrases found through a count-min sketch."""
    return approx.approx_review_phrase_counts(review_lines(spark, root))


def approx_review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Review length quantiles per creation year."""
    return approx.approx_review_length_quantiles(review_lines(spark, root))


# Graphs ---------------------------------------------------------------------

def hashtag_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of hashtags repeatedly used together."""
    return graphs.hashtag_graph_components(post_lines(spark, root))


def hashtag_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Centrality of hashtags in the co-use graph."""
    return graphs.hashtag_pagerank(post_lines(spark, root))


# Models ---------------------------------------------------------------------

def review_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rating predictions of a text model; the model is saved in a
    new folder under the checkpoint folder."""
    import uuid
    from wordtide.session import job_folder
    path = job_folder(spark, "models", f"review_rating-{uuid.uuid4().hex}")
    return models.review_rating_model(review_lines(spark, root), model_path=path)


def review_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Main latent topic of each review."""
    return models.review_topic_model(review_lines(spark, root))


# Incremental stores ---------------------------------------------------------

def _fresh_store(spark: SparkSession, name: str) -> str:
    import uuid
    from wordtide.session import job_folder
    return job_folder(spark, "stores", f"{name}-{uuid.uuid4().hex}")


def incremental_hashtag_count_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per-hashtag totals built by merging each arrival day into a new store."""
    lines = spark.read.parquet(f"{root}/post_lines.parquet")
    return incremental.incremental_hashtag_count_merge(
        lines, _fresh_store(spark, "hashtag_counts"))


def incremental_hour_day_count_merge(spark: SparkSession, root: str) -> DataFrame:
    """Posts per hour and day label built by merging each arrival day."""
    lines = spark.read.parquet(f"{root}/post_lines.parquet")
    return incremental.incremental_hour_day_count_merge(
        lines, _fresh_store(spark, "hour_day_counts"))


def most_active_authors(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most active authors with their usual handle."""
    return activity.most_active_authors(post_lines(spark, root))


def review_rating_by_hotel_month(spark: SparkSession, root: str) -> DataFrame:
    """Average rating per hotel and calendar month."""
    return reviews.review_rating_by_hotel_month(review_lines(spark, root))


def post_language_share(spark: SparkSession, root: str) -> DataFrame:
    """Posts per language and day label, with the day's share."""
    return activity.post_language_share(post_lines(spark, root))


def client_hour_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts per client application and written hour."""
    return activity.client_hour_activity(post_lines(spark, root))


# Authors, replies and words ---------------------------------------------------

def author_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each author's posts split into sessions by pauses of over 30 minutes."""
    return authors.author_sessions(post_lines(spark, root))


def author_weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many authors who joined in a week post in each later week."""
    return authors.author_weekly_retention(post_lines(spark, root))


def hashtag_author_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each hashtag's occurrences from its ten busiest authors."""
    return authors.hashtag_author_concentration(post_lines(spark, root))


def reply_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth, root and direct replies of every post in a reply chain."""
    columns = ("arrived_at", "line")
    return replies.reply_chain_depth(
        post_lines(spark, root).select(*columns).union(thread_lines(spark, root).select(*columns)))


def keyword_distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that set posts mentioning each followed name apart."""
    return wordscores.keyword_distinctive_words(post_lines(spark, root), watch_terms(spark, root))


def review_word_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of reviews with and without each word."""
    return wordscores.review_word_ratings(review_lines(spark, root))


def clean_post_archive(spark: SparkSession, root: str) -> DataFrame:
    """One clean, typed row per post."""
    return archive.clean_post_archive(post_lines(spark, root))


def saved_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Saved count files next to fresh counts of the raw lines."""
    return audit.saved_count_audit(saved_count_lines(spark, root), post_lines(spark, root), review_lines(spark, root))
