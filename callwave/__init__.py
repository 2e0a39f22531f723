"""callwave: Spark jobs that turn emergency-call incident extracts into analysis-ready tables.

The library loads delivered extract files (mixed encodings and headers), repairs and standardises
their cells, and publishes a detail table, dashboard counts and a locality map layer. Every job is
a DataFrame transform over Spark, so it runs the same on a laptop and on a cluster.
"""

__all__ = ["rules"]
