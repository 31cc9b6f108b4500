"""ovenhouse: incremental loading of a pizza-sales star schema on Spark.

Raw landing batches go through bronze (renamed, stamped copies), silver (typed,
cleaned history) and gold (type-2 product dimension, ingredient dimension,
bridge, sales and inventory facts), followed by data-quality checks and
business reports.  Every job is a DataFrame plan; loads that catch up many
landing batches at once give the same tables as loading them one by one.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
