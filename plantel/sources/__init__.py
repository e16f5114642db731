"""Readers and writers for the squad tables and delivery files."""
