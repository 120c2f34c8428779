"""Subscription, usage and churn analytics on Apache Spark.

Each analysis is a function that takes DataFrames and returns a DataFrame. Its ``run_<name>(spark, data_dir)``
entry point reads a snapshot directory and is also exposed as a ``python -m staywise`` command.
"""

__version__ = "0.1.0"
