"""Readers and writers: tables, CSV text, landed files, run outputs and the paged REST source."""
