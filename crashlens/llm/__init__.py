"""Preparing text corpora for training language models, each job a Spark DataFrame operator."""
