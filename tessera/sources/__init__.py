"""Readers and writers: tables, text lines, reports, matrices, images, LDIF."""
