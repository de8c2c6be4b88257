"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames; ``jobs`` runs them over a
folder of tables. Nothing outside this subpackage depends on it.
"""
