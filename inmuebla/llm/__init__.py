"""Operators that prepare text collections for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them to a
folder of stored tables. Nothing else in the library imports this subpackage.
"""
