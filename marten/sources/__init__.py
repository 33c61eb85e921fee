"""Readers, sinks, row-change helpers and storage layouts."""
