"""Batch jobs built from the operators: collection runs, corpus, trends, topics, models."""
