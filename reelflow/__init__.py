"""Ratings analytics and recommendation on Spark.

Parses the film, member, genre and rating files, joins them into rating
documents, ingests the same documents from a message feed into typed tables,
checks data quality, answers catalog, lookup and search requests in bulk,
makes reproducible train/test splits and trains, evaluates and serves
matrix-factorisation recommendations with Spark ML.
"""

__version__ = "0.1.0"
