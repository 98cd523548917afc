"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames or
columns; :mod:`matchday.llm.jobs` applies them to the ``documents`` table of a
folder. Nothing else in the package depends on this subpackage.
"""
