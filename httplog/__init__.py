"""httplog: HTTP access-log analytics on Spark.

Parse Combined Log Format lines from files or a Kafka topic into a typed
request table, detect request floods in event-time windows, answer the
traffic dashboard and operational reports, and check data quality, in batch
and with Structured Streaming.  See ``httplog.plans.jobs`` for one function
per report or streaming job.
"""

__version__ = "0.1.0"
