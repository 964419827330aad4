"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and the query that
applies it to a whole table of a data folder.  The rest of the library does
not depend on this package.
"""
