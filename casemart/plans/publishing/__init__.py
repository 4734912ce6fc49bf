"""Publish warehouse data downstream as a summary table, a denormalised export or a database."""
