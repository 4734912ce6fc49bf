"""Readers and writers for feeds, staging files, the warehouse and relational databases."""
