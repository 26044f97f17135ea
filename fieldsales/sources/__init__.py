"""Readers and writers: raw exports, uploads, snapshots and report tables."""
