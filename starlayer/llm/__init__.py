"""Preparation of text corpora for training language models, as distributed Spark jobs."""
