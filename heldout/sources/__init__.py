"""Readers and writers: named tables, raw text lines, CSV, LIBSVM and stream landing files."""
