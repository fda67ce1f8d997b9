"""Preparing text corpora for training language models, one operator to a module.

``jobs`` holds the ready-made queries over a folder of tables. Nothing outside
this package depends on it.
"""
