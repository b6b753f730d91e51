"""Preparation of text for training language models.

Language identification, quality and toxicity filters, exact and near
duplicates, tokenisation, chat formatting and packing, each as a Spark job.
"""
