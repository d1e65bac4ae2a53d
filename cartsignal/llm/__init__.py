"""Preparation of text corpora and vectors for training language models, as Spark jobs."""
