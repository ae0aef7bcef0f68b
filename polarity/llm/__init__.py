"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and the job
``(spark, tables_dir) -> DataFrame`` that applies it to its table.
"""
