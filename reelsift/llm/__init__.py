"""Preparing documents and web pages as training data for language models.

Every operator takes a DataFrame and the names of the columns it reads, ignores all other columns
and returns only the columns that its docstring names. ``jobs`` runs each over a folder of tables.
"""
