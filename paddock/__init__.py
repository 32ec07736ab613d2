"""paddock: a motor-racing lakehouse on Apache Spark.

Raw landing files and message streams go through bronze, silver and gold
tables with DataFrame and Structured Streaming jobs: typed ingestion,
deduplication, quarantine, upserts, slowly changing dimensions, change-feed
loads, data-quality gates, row and column security, a star schema with its
marts, and article chunking with batch retrieval and evaluation.
"""

__version__ = "0.1.0"
