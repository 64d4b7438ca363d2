"""Readers for collections, exports, logs and bulk-load files."""
