"""Whole runs of the monitor, composed from the operators."""
