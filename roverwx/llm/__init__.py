"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames of documents, pages or
conversations; ``queries`` applies them to stored tables.
"""
