"""Preparing text corpora for training language models.

Every module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns).  ``jobs`` applies them to the tables of a data folder.
"""
