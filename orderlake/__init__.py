"""orderlake: retail order analytics on Spark.

Raw order, customer, product and return data is loaded into bronze tables,
cleaned and joined into one enriched silver order table, and summarised into
gold marts and analytical reports.  Every step is a function from DataFrames
to a DataFrame built on Spark's own operators, so Catalyst plans, prunes and
distributes the work.
"""

__version__ = "0.1.0"
