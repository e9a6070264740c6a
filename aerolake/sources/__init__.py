"""Readers and writers: landed messages, tables, archives and recorded polls."""
