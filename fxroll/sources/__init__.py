"""Readers and writers: tables, raw line streams, archive files and the result store."""
