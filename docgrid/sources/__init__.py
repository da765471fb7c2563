"""Readers for the input tables, drop folders and streams."""
