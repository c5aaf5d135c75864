"""Readers and writers: the dump, the input folder, text and CSV exports, sinks and JDBC."""
