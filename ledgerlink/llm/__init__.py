"""Operators that turn a large document table into training data.

Each module holds one operator over a table with an integer id and a text column;
``queries`` runs them over a folder of tables. Nothing outside this package needs it.
"""
