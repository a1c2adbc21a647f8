"""Operators for preparing language-model training data.

Each module holds one operator over documents, urls or embeddings; ``queries``
applies them to the tables of a data folder.  Rows that hold nulls, empty or
very long texts, repeated rows and empty tables all have a defined result,
stated in each operator's docstring.  Operators read only the columns they
name, so extra columns in the input never clash with theirs.
"""
