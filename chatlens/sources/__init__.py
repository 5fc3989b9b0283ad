"""Readers and writers: envelope topics, export files, members, stop lists, result tables."""
