"""Readers for the input tables, object listings, manifests, annotation files and archives."""

from maskloop.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]
