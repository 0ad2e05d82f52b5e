"""salestream: streaming e-commerce sales analytics on Spark.

Order lines arrive as JSON messages on a topic (or as CSV export files). They are
parsed, validated and typed into a clean sales table; a membership filter announces
products the first time they are sold, a weighted Count-Min sketch tracks the
best-sellers, and HyperLogLog sketches estimate distinct counts. Every step is a
DataFrame transformation, so the same code serves batch backfills and Structured
Streaming micro-batches.
"""

__version__ = "0.1.0"
