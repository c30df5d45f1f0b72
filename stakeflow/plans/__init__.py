"""Jobs: each reads the tables of one folder and runs a composition of operators.

Every job takes ``(spark, base)`` where ``base`` is the folder holding one
``<table>.parquet`` dataset per table, and returns a DataFrame.
"""
