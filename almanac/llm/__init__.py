"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages); ``jobs`` applies them with
production settings to the tables of a folder.  Nothing else in the library depends on this package.
"""
