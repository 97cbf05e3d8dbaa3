"""Reviews out of step with what was derived from them: missing scores, stale export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.text import id_from_path, padded_file_name
from lakeside.plans.reviews import _ID_SQL, DOCUMENT_LEVEL, distinct_reviews
from lakeside.session import cut_lineage, read_table
from lakeside.sources.text_files import export_text_files, review_file_rows

#: Names that an export gives its files: the key with at least four digits, padded only up to four.
EXPORTED_NAME = r"\AReview([0-9]{4}|[1-9][0-9]{4,})\.txt\z"


def unscored_reviews(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Reviews with a text but without a document-level score, and the file to send again."""
    scored = scores.where(F.col("Classification") == DOCUMENT_LEVEL).select(id_from_path("__filepath__").alias("key"))
    with_text = reviews.where(F.col("reviewText") != "")
    return (
        distinct_reviews(with_text, "loaded_at")
        .join(scored, "key", "left_anti")
        .select("key", padded_file_name("Review", "key").alias("file_name"), "loaded_at")
    )


def run_unscored_reviews(spark: SparkSession, root: str) -> DataFrame:
    return unscored_reviews(read_table(spark, root, "reviews"), read_table(spark, root, "review_scores"))


def export_differences(reviews: DataFrame, files: DataFrame) -> DataFrame:
    """What to change in an export folder, given as `files(file_name, content)`, to match the reviews.

    Actions are `write` for a missing file, `rewrite` for one with another
    text, and `delete` for a file whose review is gone. Files that no export
    names are left out. Digests are compared, and only the texts to write are
    joined back.
    """
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)
    wanted = review_file_rows(reviews)
    there = files.where(F.col("file_name").rlike(EXPORTED_NAME)).select(
        id_from_path("file_name").alias("Id"), F.col("file_name").alias("found"), digest("content").alias("has")
    )
    changes = (
        wanted.select(F.col("key").alias("Id"), "file_name", digest("text").alias("needs"))
        .join(there.where("Id IS NOT NULL").distinct(), "Id", "full")
        .where(~F.col("needs").eqNullSafe(F.col("has")))
        .select(
            F.coalesce("file_name", "found").alias("file_name"),
            "Id",
            F.when(F.col("needs").isNull(), "delete").when(F.col("has").isNull(), "write").otherwise("rewrite").alias("action"),
        )
    )
    return changes.join(wanted.select(F.col("key").alias("Id"), "text"), "Id", "left").select("file_name", "Id", "action", "text")


def mend_export(reviews: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Writes the missing and changed files of an export folder and returns all differences found.

    `files` lists the folder as it is. Files to delete are only reported:
    whoever owns the folder removes them. A rerun after a stop finds what is
    still open.
    """
    changes = cut_lineage(export_differences(reviews, files))
    export_text_files(changes.where("action != 'delete'"), folder).count()
    return changes


def run_export_differences(spark: SparkSession, root: str) -> DataFrame:
    return export_differences(read_table(spark, root, "reviews"), read_table(spark, root, "review_files"))


# Reference SQL (DuckDB dialect) stating what the reports return.

_FILE_NAME = "'Review' || lpad(key::VARCHAR, greatest(4, length(key::VARCHAR))::INT, '0') || '.txt'"

UNSCORED_REVIEWS_SQL = f"""
SELECT DISTINCT key, {_FILE_NAME} AS file_name, loaded_at FROM reviews
WHERE reviewText <> '' AND key NOT IN (
  SELECT Id FROM (SELECT {_ID_SQL} AS Id FROM review_scores WHERE Classification = 'Document level') WHERE Id IS NOT NULL)
"""

EXPORT_DIFFERENCES_SQL = f"""
WITH r AS (SELECT DISTINCT key, {_FILE_NAME} AS file_name, coalesce(reviewText, '') AS text FROM reviews),
f AS (SELECT DISTINCT file_name, coalesce(content, '') AS content FROM review_files
      WHERE regexp_full_match(file_name, 'Review([0-9]{{4}}|[1-9][0-9]{{4,}})\\.txt'))
SELECT coalesce(r.file_name, f.file_name) AS file_name,
       coalesce(r.key, regexp_extract(f.file_name, '[0-9]+')::BIGINT) AS Id,
       CASE WHEN r.key IS NULL THEN 'delete' WHEN f.file_name IS NULL THEN 'write' ELSE 'rewrite' END AS action, r.text
FROM r FULL JOIN f ON r.file_name = f.file_name WHERE r.text IS DISTINCT FROM f.content
"""
