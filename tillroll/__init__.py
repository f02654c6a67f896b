"""tillroll: consolidate sales spread over many landed files, and report on them, with Spark.

Sources are cleaned (trimmed, null tokens normalised, typed, de-duplicated), chained together by
left joins on discovered keys and summarised into monthly, pivot and detail reports, plus audits,
analytics, corrections and streaming variants of the same jobs. Every job is a DataFrame plan that
Spark optimises and runs across the cluster.
"""

__version__ = "0.1.0"
