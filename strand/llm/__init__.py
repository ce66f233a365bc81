"""Preparation of text corpora for language-model training.

Every operator takes a table of documents (``doc_id``, ``text`` and any other
columns) and works on whole texts, spread over Spark tasks.  Nothing else in
the library imports this package.
"""
