"""Readers and writers: landed tables, raw files, ZIP archives, stored tables and databases."""
