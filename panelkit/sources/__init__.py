"""Readers, writers and the inventory of published datasets."""
