"""Card-payment analytics on Spark.

Raw payments arrive as CSV lines or as messages on a topic. ``cardlens`` cleans
them into one nested transaction table, adds a spending category and a country,
and computes the payment reports over it, as batch jobs and as Structured
Streaming jobs that share the same DataFrame functions.
"""

__version__ = "0.1.0"
