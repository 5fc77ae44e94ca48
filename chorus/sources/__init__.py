"""Readers for the stored tables and the landed API pages."""
