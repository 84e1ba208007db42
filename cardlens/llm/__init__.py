"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or web pages, with its
own interface; :mod:`cardlens.llm.queries` applies them to the tables of a folder.
Nothing outside this subpackage depends on it.
"""
