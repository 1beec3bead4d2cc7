"""Readers and writers for input tables, text formats, scratch tables and published outputs."""
