"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also take `output_dir`. Tables are written there under fixed names, or to a
new directory under spark.checkpoint.dir if it is omitted. The `sql` directory holds the equivalent
plain SQL for each job with an exact result.
"""
