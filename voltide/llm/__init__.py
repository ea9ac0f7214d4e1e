"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and, below it, a
job of the form ``(spark, data_folder) -> DataFrame`` that applies it to a
whole ``documents`` table.
"""
