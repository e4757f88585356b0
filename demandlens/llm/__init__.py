"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with its general interface and, at the end, the
job that applies it to a folder of tables. Nothing else in the package imports
this subpackage.
"""
