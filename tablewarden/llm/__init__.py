"""Preparing text for language-model training: cleaning, deduplication, mixing.

Each module holds one operator from DataFrame to DataFrame and, at its end, a job
of the form ``job(spark, folder)`` that runs it over a folder's tables.
"""
