"""speaklake: analytics lakehouse jobs for a spoken-English practice product, on Spark.

Operational extracts (accounts, practice attempts, word results, page views, beacons,
payments, interviews) are cleaned, deduplicated, stripped of erased accounts and turned
into gold tables and reports with the DataFrame, SQL and Structured Streaming APIs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
