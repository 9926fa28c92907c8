"""Operators of a training-data pipeline over documents, web pages and embeddings.

Each module holds one operator (a function from DataFrames to a DataFrame) and the
job that runs it over a folder of Parquet tables.
"""
