"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface, and at its end the
job that applies it to the tables of a landing folder.
"""
