"""Preparing text and vectors for language-model training.

Each module holds one operation over a document (or embedding) table, as a
general operator plus a job ``(spark, data_dir) -> DataFrame`` that applies it
to the whole table with production parameters.
"""
