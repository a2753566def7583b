"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module holds one operation with its own general interface; ``queries``
applies them to a folder of tables. Nothing outside this package imports it.
"""
