"""Readers, cleaning steps, stores and sinks."""
