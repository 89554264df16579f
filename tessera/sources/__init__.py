"""Readers and writers with declared schemas."""

from tessera.sources.tables import SCHEMAS, read_table
