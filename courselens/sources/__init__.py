"""Readers and writers: tables, CSV exports, text files, the JSON catalog and the sitemap."""
