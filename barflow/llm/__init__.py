"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a documents table (``doc_id``, ``text`` and, where it
needs them, ``source``) and returns a DataFrame.  Columns an operator does
not use may have any name and type.
"""
