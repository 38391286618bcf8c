"""Declared schemas, table readers, guarded writers and storage folders."""
