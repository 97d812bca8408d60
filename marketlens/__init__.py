"""marketlens: Spark-native analytics for an online shop's orders and customer reviews.

The package loads raw shop exports with fixed schemas, derives a reproducible event
log, labels reviews by sentiment and complaint topic, keeps daily per-category KPIs
current in batch and Structured Streaming, searches reviews by vector similarity and
answers common merchandising questions. Every operator is a function from DataFrames
to DataFrames; jobs in ``marketlens.plans`` wire them to storage.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
