"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and one query that
applies it to the ``documents`` or ``pages`` table of a tables folder.  Nothing
else in the library imports this package.
"""
