"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operator over DataFrames and, at its end, the job that
applies it to the table ``documents`` (or ``embeddings``) of a data folder.
"""
