"""Preparation of text corpora for language-model training.

One module per operator: exact, line-wise, substring and near-duplicate removal, quality
rules, language-model scores, personal data, secrets, source mixing and sequence packing.
Operators take a DataFrame of documents and return a DataFrame. ``queries`` applies each of
them to the ``documents`` table of a folder.

A word is everywhere a run of characters other than ASCII white space, and a missing text
counts as an empty one.
"""
