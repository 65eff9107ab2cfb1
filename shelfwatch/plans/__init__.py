"""Named queries. Each takes a SparkSession and a warehouse location, and returns a DataFrame.

Queries never modify the source warehouse. A query that runs a job writes to a warehouse branch, in ``output`` or
by default in a new directory under ``spark.checkpoint.dir``, and reads its result from that branch.
"""
