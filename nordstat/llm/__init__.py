"""Operators that turn a corpus of documents into training data for language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this
subpackage.

Common rules. A NULL text counts as an empty one unless a docstring says
otherwise. Output columns replace input columns of the same name; names that
start with two underscores are reserved for working columns. Repeated rows are
separate rows and all stay in the result unless the operator removes copies.
An empty table gives an empty result with the same columns.
"""
