"""Preparing text for language-model training: cleaning, deduplication, scoring, packing.

Each module holds one operator on DataFrames of documents or pages, and a job
that applies it to a whole stored table. Nothing outside this package
imports it.
"""
