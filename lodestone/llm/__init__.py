"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over any DataFrame and,
at its end, the named job that applies it to a whole table.
"""
