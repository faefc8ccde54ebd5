"""shoptide: a real-time shop warehouse on Spark.

Raw behaviour logs and database change records become cleaned facts, current
dimensions, wide order and payment tables, windowed statistics and daily
reports.  Every operator is a DataFrame -> DataFrame function usable in batch
jobs and, where it makes sense, in Structured Streaming queries.
"""

__version__ = "0.1.0"
