"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to the stored tables.
Intermediate tables go to the shared folder of the session (see ``chorus.session``).
"""
