"""Operators for preparing language-model training text on Spark.

Each module takes DataFrames of documents, pages or conversations and returns
DataFrames; nothing here is imported by the rest of the library.
"""
