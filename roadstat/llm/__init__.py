"""Preparation of language-model training text with Spark.

Each module holds one operator with a general interface over DataFrames and
the job that applies it to a folder of tables.  ``corpus_pipeline`` at the top
of the repository chains five of them into one cleaned, mixed, sharded corpus.
"""
