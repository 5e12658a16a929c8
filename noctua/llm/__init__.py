"""Preparing text corpora for language-model training.

Nothing outside this package imports it. Words are runs of characters other
than ASCII white space unless a module says otherwise.
"""
