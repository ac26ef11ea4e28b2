"""Readers and writers: project tables, text files, catalog tables, JDBC and message topics."""
