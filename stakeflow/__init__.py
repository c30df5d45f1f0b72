"""stakeflow: company-ownership, change-data and audience analytics on Spark.

The package is a library of DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), composed
jobs over a folder of tables (``plans``) and Structured Streaming wrappers
(``streaming``).  Every operator takes and returns DataFrames; nothing is
collected to the driver except loop-control counts.
"""

__version__ = "0.1.0"
