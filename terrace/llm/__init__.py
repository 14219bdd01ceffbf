"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator (``DataFrame -> DataFrame``, column names as
arguments) and a job of ``(spark, folder)`` that applies it to a whole table.
"""
