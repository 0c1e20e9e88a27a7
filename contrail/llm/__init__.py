"""Preparing text for training language models: filtering, deduplication, tokens, search.

Each module holds one operator over plain DataFrames; ``contrail.llm.queries`` applies
them to a folder of tables.
"""
