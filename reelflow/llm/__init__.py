"""Preparation of text corpora for training language models, on Spark.

Each module is one operator with its own interface; ``queries`` applies them
to the tables of a corpus folder.
"""
