"""Readers and writers: the paged API, landed tables, the page log, stored line tables and CSV exports."""
