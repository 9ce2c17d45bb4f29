"""Operators that prepare a text corpus for training language models.

Inputs follow the schemas in :mod:`starsift.llm.tables`, and each operator reads only the columns it
documents. See :mod:`starsift.llm.queries` for predefined jobs that run on a data directory.
"""
