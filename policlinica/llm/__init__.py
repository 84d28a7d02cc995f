"""Preparation of text and vector corpora for training language models.

Each module holds one operator as a DataFrame function: near-duplicate search,
language identification, tokenization, exact vector search, text extraction
from web pages, sharding and mixing. ``queries`` applies them to the tables of
a corpus folder.
"""
