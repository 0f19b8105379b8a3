"""Preparing text corpora for language-model training.

Each module is one operator on DataFrames (tokenizing, mixing, several kinds of
deduplication, quality rules, vector search, URL filters, page text, web
archives); :mod:`roadpulse.llm.jobs` applies them to whole tables.
"""
