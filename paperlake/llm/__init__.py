"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame;
:mod:`paperlake.llm.jobs` applies them to whole tables of a folder.
"""
