"""Readers and writers: flow tables, the column catalog, stored reports."""
