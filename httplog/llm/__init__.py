"""Operators that prepare web text for training language models.

Each module holds one operator over DataFrames of documents or pages;
``queries`` applies them to a data folder with production parameters.
"""
