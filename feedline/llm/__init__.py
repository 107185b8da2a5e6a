"""Operators that turn a document corpus into training data.

Each module holds one operator with a general interface; ``jobs`` holds the
thin queries that apply the operators to the ``documents`` and
``conversations`` tables.  Words are maximal runs of characters other than
the six ASCII white-space characters (space and 0x09-0x0D) everywhere.
"""
