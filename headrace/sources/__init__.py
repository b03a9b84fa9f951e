"""Readers for topics, files, documents and remote systems, plus job output tables."""
