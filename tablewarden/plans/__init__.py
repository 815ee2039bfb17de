"""Jobs over a warehouse folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the metadata
tables as ``<name>.parquet``, reads what it needs with declared schemas and
returns the report as a lazy DataFrame.
"""
