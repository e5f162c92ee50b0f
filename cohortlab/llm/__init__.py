"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to the stored ``documents``, ``pages`` and ``benchmark``
tables.
"""
