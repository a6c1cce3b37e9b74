"""Preparing text for training language models: cleaning, deduplication, tokens, packing.

Each module holds one operation on DataFrames; `queries` applies them to the
tables of a data folder.
"""
