"""Readers and writers for CSV files, JSON messages, directories, catalogs and databases."""
