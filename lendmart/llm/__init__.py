"""Operators that prepare a text corpus for training language models. Nothing else in the library uses them.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators treat null text as
empty and are unaffected by extra columns, regardless of their names.
"""
