"""Lakeside: Spark jobs for lakehouse analytics.

Reports on statement history, review sentiment, sales and workspace
inventories; keyed API ingestion into partitioned tables; table upkeep
(update, insert, compaction, file reports); exact vector search; and
model-assisted enrichment with caller-supplied model clients.

Every job is a plain function over DataFrames and Columns. Relational work
stays in Spark's built-in operators; Python runs on executors only for calls
to outside services (HTTP fetchers, models) and Parquet footers.
"""

__all__ = ["session"]
