"""Prepare text corpora and embeddings for language model training.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise,
null text is treated as empty, duplicate rows and rows with a null ID are processed like any other document,
empty input returns an empty result, and added columns overwrite input columns of the same name.
"""
