"""Declared schemas, the table layout of the three layers, and the sinks."""
