"""Preparing text for training language models: scans, filters, near-copy search, mixing and packing.

Each module holds one operator. It takes a table of documents with the columns ``doc_id`` and ``text`` and
ignores columns that it does not name. :mod:`vitrine.llm.reports` applies each operator to a folder of tables.
"""
