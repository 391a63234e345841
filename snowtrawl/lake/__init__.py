"""Typed tables with schemas inferred and evolved from schemaless JSON records."""
