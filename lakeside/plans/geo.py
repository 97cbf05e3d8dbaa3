"""Questions over a fixed-depth region hierarchy.

The hierarchy has four levels, each its own table joined to its parent by
code: country, major region, basic region and specific region. Metropolitan
regions and region classes (mountain, island, coastal, border) attach to
specific regions. Level tables are small next to the specific regions, so
the joins walk upward from the leaves and aggregate before reporting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.session import read_table


@dataclass
class Hierarchy:
    """Level tables: country(country_code, country_name), major(major_code, country_code),
    basic(basic_code, major_code), specific(region_code, region_name, basic_code)."""

    country: DataFrame
    major: DataFrame
    basic: DataFrame
    specific: DataFrame

    def leaves(self) -> DataFrame:
        """Specific regions with every ancestor code; unmatched rows drop out."""
        return (
            self.specific.join(self.basic, "basic_code")
            .join(self.major, "major_code")
            .join(self.country, "country_code")
        )


def metro_count_by_country(h: Hierarchy, metros: DataFrame) -> DataFrame:
    """Metropolitan regions per country, largest first; countries with none are omitted."""
    return (
        h.leaves()
        .join(metros, "region_code")
        .groupBy(F.col("country_name").alias("country"))
        .agg(F.count(F.lit(1)).alias("metros"))
        .orderBy(F.col("metros").desc(), F.col("country"))
    )


def metro_regions(h: Hierarchy, metros: DataFrame, country: str) -> DataFrame:
    """Each metropolitan region of a country with its city."""
    return (
        h.leaves()
        .where(F.col("country_name") == country)
        .join(metros, "region_code")
        .select("region_code", "region_name", "city")
    )


def metro_count_by_city(h: Hierarchy, metros: DataFrame, country: str) -> DataFrame:
    """Metropolitan regions per city within a country, largest first."""
    return (
        metro_regions(h, metros, country)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("metros"))
        .orderBy(F.col("metros").desc(), F.col("city"))
    )


def region_class_totals(h: Hierarchy, classes: DataFrame) -> DataFrame:
    """Regions per class, hierarchy level (country, major) and category.

    `classes` holds (region_code, class, category) with a NULL category for
    classes that have none; a region may be in several classes.
    """
    tagged = h.leaves().join(classes, "region_code")
    per_level = [
        tagged.select("class", F.lit(level).alias("level"), F.col(code).cast("long").alias("level_code"), "category", "region_code")
        for level, code in (("country", "country_code"), ("major", "major_code"))
    ]
    stacked = per_level[0].unionByName(per_level[1])
    return stacked.groupBy("class", "level", "level_code", "category").agg(
        F.count_distinct("region_code").alias("regions")
    )


REGION_CLASSES = ["metropolitan", "mountain", "island", "coastal", "border"]


def region_directory(regions: DataFrame) -> DataFrame:
    """One row per specific region with the names of its parents, its classes and its cities.

    A parent counts only if it is exactly one level higher; above a missing one
    all names are NULL. The levels are joined from the top, so the small upper
    ones are named before the many specific regions meet them.
    """
    at = lambda level: regions.where(F.col("level") == level)
    above = at("country").select(F.col("region_code").alias("parent_code"), F.col("region_name").alias("country"))
    names = ["country"]
    for level in ("major", "basic"):
        named = at(level).select("region_code", "parent_code", F.col("region_name").alias(f"{level}_region"))
        names = [f"{level}_region", *names]
        above = named.join(above, "parent_code", "left").select(F.col("region_code").alias("parent_code"), *names)
    cities = F.array_sort(F.array_distinct(F.filter("city_names", lambda c: c.isNotNull())))
    return (
        at("specific")
        .join(above, "parent_code", "left")
        .select(
            "region_code",
            "region_name",
            *names,
            *[F.coalesce(F.exists("classes", lambda c: c.eqNullSafe(F.lit(name))), F.lit(False)).alias(name) for name in REGION_CLASSES],
            F.coalesce(cities, F.array().cast("array<string>")).alias("cities"),
        )
    )


def run_region_directory(spark: SparkSession, root: str) -> DataFrame:
    return region_directory(read_table(spark, root, "region_hierarchy"))


# Reference SQL (DuckDB dialect).

REGION_DIRECTORY_SQL = """
SELECT s.region_code, s.region_name, b.region_name AS basic_region, m.region_name AS major_region, c.region_name AS country,
       coalesce(list_contains(s.classes, 'metropolitan'), false) AS metropolitan,
       coalesce(list_contains(s.classes, 'mountain'), false) AS mountain,
       coalesce(list_contains(s.classes, 'island'), false) AS island,
       coalesce(list_contains(s.classes, 'coastal'), false) AS coastal,
       coalesce(list_contains(s.classes, 'border'), false) AS border,
       coalesce(list_sort(list_distinct(s.city_names)), []) AS cities
FROM region_hierarchy s
LEFT JOIN region_hierarchy b ON b.region_code = s.parent_code AND b.level = 'basic'
LEFT JOIN region_hierarchy m ON m.region_code = b.parent_code AND m.level = 'major'
LEFT JOIN region_hierarchy c ON c.region_code = m.parent_code AND c.level = 'country'
WHERE s.level = 'specific'
"""
