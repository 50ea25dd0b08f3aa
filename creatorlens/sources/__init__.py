"""Readers of stored tables and landed API responses, and versioned table writes."""
