"""Declared schemas, table readers, layer storage and inventory documents."""
