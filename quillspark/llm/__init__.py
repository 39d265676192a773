"""Preparing training text for language models: screening, deduplication, tokens, scoring, search and shards.

Every operator takes DataFrames and returns a DataFrame. Unless an operator
says otherwise, a null text counts as an empty one, an empty table gives an
empty result, and columns that an operator does not use are ignored, whatever
their names.
"""
