"""reelsift: cleaning, ingest, embedding and similarity search over film critics' reviews on Spark.

Every job is a DataFrame -> DataFrame function (or a Structured Streaming query built from them),
so batch and streaming share the same transforms and Catalyst plans the whole pipeline.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
