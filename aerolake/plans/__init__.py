"""Named jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``; parameters have the documented defaults and can be
overridden by keyword.
"""
