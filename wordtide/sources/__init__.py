"""Readers for landed line tables and writers for count files."""
