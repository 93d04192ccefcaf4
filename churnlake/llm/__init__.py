"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``corpus`` applies them with
production settings to the tables of a data folder.
"""
