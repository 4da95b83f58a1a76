"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; the corpus stays spread
over the executors.  Nothing outside this subpackage imports it.
"""
