"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`ward_analytics.llm.queries` applies
them, with production parameters, to the whole tables of a data folder.
"""
