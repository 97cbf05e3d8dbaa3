"""Review sentiment: scores joined back to reviews, exports and review reports.

A sentiment service scores review text files named after the review key; its
output carries only the file path. These jobs recover the key from the
path, join scores to reviews, export reviews as text files for scoring, and
report on the results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeside.functions.text import id_from_path
from lakeside.operators import incremental
from lakeside.operators.tables import materialize_view
from lakeside.session import new_output_dir, read_table
from lakeside.sources.text_files import export_text_files, in_subfolder, review_file_rows, scan_text_files

DOCUMENT_LEVEL = "Document level"
SENTIMENTS = ["positive", "negative", "neutral", "mixed"]

REVIEW_COLUMNS = [
    "reviewerName",
    "overall",
    "reviewText",
    "day_diff",
    "helpful_yes",
    "helpful_no",
    "total_vote",
    "score_pos_neg_diff",
    "score_average_rating",
    "wilson_lower_bound",
]


def sentiment_score(pos: Column | str = "PositiveConfidenceScore", neg: Column | str = "NegativeConfidenceScore") -> Column:
    """Positive minus negative confidence; neutral is ignored. NULL if either is NULL."""
    p = F.col(pos) if isinstance(pos, str) else pos
    n = F.col(neg) if isinstance(neg, str) else neg
    return p - n


def scores_with_ids(scores: DataFrame) -> DataFrame:
    """Every score row with the review id recovered from its file path."""
    return scores.select(
        id_from_path("__filepath__").alias("Id"),
        "Classification",
        "Sentiment",
        "PositiveConfidenceScore",
        "NeutralConfidenceScore",
        "NegativeConfidenceScore",
    )


def run_scores_with_ids(spark: SparkSession, root: str) -> DataFrame:
    return scores_with_ids(read_table(spark, root, "review_scores"))


def document_sentiment(scores: DataFrame) -> DataFrame:
    """Document-level score rows: id, label and signed score."""
    return scores.where(F.col("Classification") == DOCUMENT_LEVEL).select(
        id_from_path("__filepath__").alias("Id"), "Sentiment", sentiment_score().alias("sentimentScore")
    )


def run_document_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return document_sentiment(read_table(spark, root, "review_scores"))


def distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """One row per review key; rows repeating a key are whole copies."""
    return reviews.select("key", *columns).dropDuplicates(["key"])


def review_sentiment(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Reviews with their document-level sentiment; unscored reviews drop out."""
    docs = document_sentiment(scores).where(F.col("Id").isNotNull())
    revs = distinct_reviews(reviews, *REVIEW_COLUMNS)
    return revs.join(docs, revs["key"] == docs["Id"]).select(
        "Id", *REVIEW_COLUMNS, "sentimentScore", "Sentiment"
    )


def refresh_review_sentiment(
    reviews: DataFrame, scores: DataFrame, table: str = "review_sentiment", view: str = "reviews_with_sentiment"
) -> DataFrame:
    """Recomputes the reviews-with-sentiment table whole and publishes a view over it."""
    return materialize_view(review_sentiment(reviews, scores), table, view)


def run_review_sentiment_view(spark: SparkSession, root: str) -> DataFrame:
    return refresh_review_sentiment(read_table(spark, root, "reviews"), read_table(spark, root, "review_scores"))


def review_sentiment_by_rating(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Average sentiment score and label counts per star rating."""
    joined = review_sentiment(reviews, scores)
    return joined.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("sentimentScore").alias("avg_sentiment"),
        *[F.count(F.when(F.col("Sentiment") == s, 1)).alias(s) for s in SENTIMENTS],
    )


def run_review_sentiment_by_rating(spark: SparkSession, root: str) -> DataFrame:
    return review_sentiment_by_rating(read_table(spark, root, "reviews"), read_table(spark, root, "review_scores"))


def most_helpful_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Top k reviews by helpfulness lower bound for each star rating; ties to the smaller key.

    Ranks with dense_rank over (bound, key), which gives whole-row copies the
    same rank, so the per-rating limit runs before any deduplication and
    Spark can cut each rating to k rows map-side.
    """
    order = Window.partitionBy("overall").orderBy(F.col("wilson_lower_bound").desc(), F.col("key"))
    ranked = (
        reviews.where(F.col("overall").isNotNull())
        .select("overall", "key", "reviewerName", "wilson_lower_bound", "total_vote")
        .withColumn("rank", F.dense_rank().over(order))
        .where(F.col("rank") <= k)
    )
    return ranked.dropDuplicates(["overall", "key"]).select(
        "overall", F.col("rank").cast("int"), "key", "reviewerName", "wilson_lower_bound", "total_vote"
    )


def run_most_helpful_reviews(spark: SparkSession, root: str) -> DataFrame:
    return most_helpful_reviews(read_table(spark, root, "reviews"))


def review_high_water_mark(reviews: DataFrame) -> DataFrame:
    """The largest review key and the number of distinct keys."""
    return incremental.high_water_mark(reviews, "key")


def run_review_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return review_high_water_mark(read_table(spark, root, "reviews"))


def export_increment(reviews: DataFrame, export_dir: str, mark_path: str, prefix: str = "Review") -> DataFrame:
    """Exports reviews above the stored mark as one text file each, then advances the mark.

    Returns the exported (key, file_name, text) rows. The mark is written
    only after every file is; with nothing new it stays as it was.
    """
    spark = reviews.sparkSession
    mark = incremental.read_mark(spark, mark_path)
    pending = incremental.after_mark(reviews, "key", mark)
    bound = pending.agg(F.max("key")).first()[0]
    if bound is None:
        return review_file_rows(pending.limit(0), prefix)
    rows = review_file_rows(pending.where(F.col("key") <= F.lit(bound)), prefix)
    export_text_files(rows, export_dir).agg(F.count(F.lit(1))).first()
    incremental.write_mark(spark, mark_path, bound)
    return rows


def run_review_export_increment(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "review_export")
    return export_increment(read_table(spark, root, "reviews"), os.path.join(base, "files"), os.path.join(base, "mark"))


def run_review_text_folder_scan(spark: SparkSession, root: str) -> DataFrame:
    """Exports every review, then reads the folder back."""
    folder = os.path.join(new_output_dir(spark, "review_files"), "files")
    rows = review_file_rows(read_table(spark, root, "reviews"))
    export_text_files(rows.withColumn("path", in_subfolder("key", "file_name")), folder, name_col="path").count()
    return scan_text_files(spark, folder)


# Reference SQL (DuckDB dialect) stating what the review reports return.

_ID_SQL = "CASE WHEN regexp_extract(__filepath__, '([0-9]+)\\.txt$', 1) <> '' THEN TRY_CAST(regexp_extract(__filepath__, '([0-9]+)\\.txt$', 1) AS BIGINT) END"

SCORES_WITH_IDS_SQL = f"""
SELECT {_ID_SQL} AS Id, Classification, Sentiment, PositiveConfidenceScore, NeutralConfidenceScore,
       NegativeConfidenceScore
FROM review_scores
"""

DOCUMENT_SENTIMENT_SQL = f"""
SELECT {_ID_SQL} AS Id, Sentiment, PositiveConfidenceScore - NegativeConfidenceScore AS sentimentScore
FROM review_scores WHERE Classification = 'Document level'
"""

REVIEW_SENTIMENT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reviews),
d AS (SELECT {_ID_SQL} AS Id, Sentiment, PositiveConfidenceScore - NegativeConfidenceScore AS sentimentScore
      FROM review_scores WHERE Classification = 'Document level')
SELECT d.Id, reviewerName, overall, reviewText, day_diff, helpful_yes, helpful_no, total_vote,
       score_pos_neg_diff, score_average_rating, wilson_lower_bound, sentimentScore, Sentiment
FROM r JOIN d ON r.key = d.Id
"""

REVIEW_SENTIMENT_BY_RATING_SQL = (
    "WITH v AS (" + REVIEW_SENTIMENT_SQL + """)
SELECT overall, count(*)::BIGINT AS reviews, avg(sentimentScore) AS avg_sentiment,
  count(*) FILTER (WHERE Sentiment = 'positive')::BIGINT AS positive,
  count(*) FILTER (WHERE Sentiment = 'negative')::BIGINT AS negative,
  count(*) FILTER (WHERE Sentiment = 'neutral')::BIGINT AS neutral,
  count(*) FILTER (WHERE Sentiment = 'mixed')::BIGINT AS mixed
FROM v GROUP BY overall
"""
)

MOST_HELPFUL_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews WHERE overall IS NOT NULL),
k AS (SELECT overall, CAST(row_number() OVER (PARTITION BY overall ORDER BY wilson_lower_bound DESC, key) AS INT) AS rank,
             key, reviewerName, wilson_lower_bound, total_vote FROM r)
SELECT * FROM k WHERE rank <= 10
"""

REVIEW_HIGH_WATER_MARK_SQL = "SELECT max(key) AS last_key, count(DISTINCT key)::BIGINT AS rows FROM reviews"

REVIEW_EXPORT_SQL = """
SELECT DISTINCT key, 'Review' || lpad(key::VARCHAR, greatest(4, length(key::VARCHAR))::INT, '0') || '.txt' AS file_name,
       coalesce(reviewText, '') AS text
FROM reviews
"""

REVIEW_TEXT_FOLDER_SCAN_SQL = """
SELECT DISTINCT 'Review' || lpad(key::VARCHAR, greatest(4, length(key::VARCHAR))::INT, '0') || '.txt' AS file_name,
       key AS Id, reviewText AS text
FROM reviews WHERE reviewText IS NOT NULL AND reviewText <> ''
"""

DAILY_REVIEW_SENTIMENT_SQL = """
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS day, Sentiment, count(*)::BIGINT AS documents,
       avg(PositiveConfidenceScore - NegativeConfidenceScore) AS avg_score
FROM review_scores WHERE Classification = 'Document level' GROUP BY ALL
"""
