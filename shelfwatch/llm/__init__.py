"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. ``queries`` applies each operator to its input table.
"""
