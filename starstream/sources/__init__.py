"""Readers: raw tables, file trees, relational tables (topics live in ``streaming``)."""
