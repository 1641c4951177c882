"""Preparing text for training language models: language identification,
near-duplicate removal, benchmark decontamination, personal data and secret
scans, page text, URL filters, token counts, vector search and source mixing.

Each module holds one operator with a general interface over DataFrames.
``queries`` applies the operators to the corpus tables (``documents``,
``pages``, ``embeddings``, ``benchmark``).
"""
