"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames with an integer ``doc_id`` and a
``text`` column; ``queries`` applies them to the ``documents`` table of a
folder. Nothing else in the package imports this subpackage.
"""
