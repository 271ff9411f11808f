"""Readers and writers: landed tables, API pages, landing listings, stored tables."""
