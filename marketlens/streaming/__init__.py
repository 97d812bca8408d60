"""Structured Streaming consumers of the review topic and the jobs that run them.

Each consumer is a ``foreachBatch`` function over a message stream with the broker's
columns. Every side effect of a micro-batch is written to a folder named by the
batch id (overwritten on retry), and state that later batches depend on is staged
before it changes, so a retried or replayed micro-batch produces the same results.
"""
