"""Readers of the raw tables and writers of stored stages and results."""
