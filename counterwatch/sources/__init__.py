"""Readers for the input tables and the versioned store of owned tables."""
