"""Readers for landed and stage tables, and extraction of corpus rows from them."""
