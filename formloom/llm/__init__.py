"""Prepare a text corpus for training language models.

Nothing else in formloom depends on this package. `queries` applies each operator to a folder of
Parquet tables.
"""
