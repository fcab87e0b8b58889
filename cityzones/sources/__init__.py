"""Declared schemas and readers for every input and output of the library."""
