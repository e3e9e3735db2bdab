"""Readers and writers for edge tables, edge-list text files, change feeds and stored tables."""
