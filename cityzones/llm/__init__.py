"""Operators that turn a crawl of documents into language-model training data.

Each module holds one operator: a function over DataFrames with its own parameters, and a thin
job ``(spark, data_dir) -> DataFrame`` that applies it to a whole table with production
parameters. Operators read only the columns they name, so further columns of any name are
ignored. Null texts count as empty.
"""
