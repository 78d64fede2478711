"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames of any
schema that has the named columns, and one query that applies it to a folder
of tables.  Every operator works on whole tables and whole texts; results
that several steps share are written to the session's shared folder.
"""
