"""Receivable lifecycle analytics on Spark.

The library turns JSON business events about receivables (openings, cancellations and negotiations) into one
up-to-date lifecycle document per receivable, keeps a keyed history of the events, reports on the portfolio and
reconciles the documents against their history. The same DataFrame functions serve batch backfills and
Structured Streaming jobs.
"""

__all__ = ["session", "schemas"]
