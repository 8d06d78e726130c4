"""Preparing text corpora for training language models.

Each module holds one operation over a table of documents or vectors:
quality rules, near-duplicate groups, secret scans, mixing by weight, BPE
encoding, licence scans, toxicity and quality classifiers, and scoring by a
language model.  ``jobs`` applies them to whole tables.
"""
