"""Whole jobs composed from operators, and the named queries over a data folder."""
