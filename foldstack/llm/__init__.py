"""Operators that turn a large document collection into training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the stored tables.
"""
