"""Operators that turn a table of documents into training data.

Each module is one operator on DataFrames: packing token sequences, scoring
toxicity and quality, finding near-duplicates, repeated line runs, benchmark
leaks and secrets, nearest neighbours, sharding, token files on disk, prefix trees
of conversations, archives of web pages, and drawing documents like a target.
``jobs`` applies each of them to a folder of tables.
"""
