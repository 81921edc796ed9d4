"""Operators that turn a text corpus into training data: filtering, deduplication, scanning, mixing, tokenizing.

Every operator is a function from DataFrames to a DataFrame.  Text columns may be null (read as empty),
and other columns are carried along or ignored, so tables with extra columns work unchanged.
"""
