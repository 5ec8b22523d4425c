"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface; ``queries`` applies the operators
to the ``documents`` tables of a data folder.
"""
