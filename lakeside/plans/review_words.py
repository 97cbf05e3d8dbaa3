"""Words that set complaints apart from praise in reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.text import id_from_path
from lakeside.plans.reviews import DOCUMENT_LEVEL, distinct_reviews
from lakeside.session import cut_lineage, read_table


def latest_sentiment(scores: DataFrame) -> DataFrame:
    """The label of each review's latest document-level score, on ties the alphabetically first."""
    scored = scores.where(F.col("Classification") == DOCUMENT_LEVEL).select(
        id_from_path("__filepath__").alias("key"), F.struct(-F.unix_micros("scored_at"), "Sentiment").alias("s")
    )
    return scored.where("key IS NOT NULL").groupBy("key").agg(F.min("s").alias("s")).select("key", F.col("s.Sentiment").alias("sentiment"))


def review_complaint_words(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Each word with the negative and positive reviews that hold it; `lean` is above 0 for words of complaints.

    A word is a longest run of letters in lower case and counts once per
    review. One is added to all counts, so a word that only one side uses gets a
    finite lean, and rare words stay near 0.
    """
    judged = latest_sentiment(scores).where(F.col("sentiment").isin("negative", "positive"))
    judged = cut_lineage(distinct_reviews(reviews, "reviewText").join(judged, "key").select("reviewText", "sentiment"))
    side = lambda name: F.count(F.when(F.col("sentiment") == name, 1))
    totals = judged.agg(side("negative").alias("n"), side("positive").alias("p")).first()
    words = F.array_distinct(F.split(F.lower("reviewText"), r"\P{L}+"))
    counted = (
        judged.select("sentiment", F.explode(words).alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(side("negative").alias("negative"), side("positive").alias("positive"))
    )
    share = lambda name, total: F.log((F.col(name) + 1) / F.lit(total + 1.0))
    return counted.withColumn("lean", share("negative", totals["n"]) - share("positive", totals["p"]))


def run_review_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    return review_complaint_words(read_table(spark, root, "reviews"), read_table(spark, root, "review_scores"))


# Reference SQL (DuckDB dialect).

REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH s AS (
  SELECT TRY_CAST(regexp_extract(__filepath__, '([0-9]+)\.txt$', 1) AS BIGINT) AS key, Sentiment
  FROM review_scores WHERE Classification = 'Document level'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY scored_at DESC, Sentiment) = 1
),
r AS (SELECT DISTINCT key, reviewText FROM reviews),
j AS (SELECT key, reviewText, Sentiment FROM r JOIN s USING (key) WHERE Sentiment IN ('negative', 'positive')),
w AS (SELECT DISTINCT key, Sentiment, unnest(regexp_extract_all(lower(reviewText), '\p{L}+')) AS word FROM j),
c AS (SELECT word, count(*) FILTER (WHERE Sentiment = 'negative') AS negative, count(*) FILTER (WHERE Sentiment = 'positive') AS positive
      FROM w GROUP BY 1)
SELECT *, ln((negative + 1) / ((SELECT count(*) FROM j WHERE Sentiment = 'negative') + 1.0))
        - ln((positive + 1) / ((SELECT count(*) FROM j WHERE Sentiment = 'positive') + 1.0)) AS lean
FROM c
"""
