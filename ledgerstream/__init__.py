"""ledgerstream: banking change-data-capture and transaction analytics on Spark.

Validate source tables, turn row changes into an event feed, land the feed as gzip JSON
lines, load landed files incrementally into a raw (bronze) table, reduce the changes to
a typed fact of current transactions, and report volumes and trends from it.
"""

__all__ = ["contracts", "session"]
