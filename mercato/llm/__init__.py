"""Preparation of text corpora for training language models.

Every module holds one operation over a table of documents (``doc_id``, ``text``,
``lang``, ``source``) or of vectors; ``jobs`` runs each over a folder of tables.
Operations read only the columns they name and return the document id with their
own results, so further columns of any name in the input never clash with them.
"""
