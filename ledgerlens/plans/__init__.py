"""Analyses composed from the operators: the library's user-level functions."""
