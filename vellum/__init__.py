"""vellum: an incremental order-and-customer warehouse built on Spark.

Staged JSON Lines documents are loaded into raw (bronze) tables, projected
into a type 2 customer dimension and an order-line fact table (silver),
summarised into daily sales and customer lifetime tables (gold), and guarded
by data-quality checks. Every step is a DataFrame function, usable in batch
jobs and inside Structured Streaming micro-batches.
"""
