"""The jobs: each reads warehouse tables from a folder and returns a report.

Every job takes ``(spark, tables)`` first, where ``tables`` is the folder that
holds one ``<name>.parquet`` per table, then keyword parameters with the usual
defaults. The DataFrame-level operators they are made of are public too, so a
caller with tables from elsewhere can use those directly.
"""
