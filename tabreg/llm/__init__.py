"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface: it takes DataFrames
and returns DataFrames.  ``queries`` applies every operator to whole tables
of documents, pages and benchmark items.
"""
