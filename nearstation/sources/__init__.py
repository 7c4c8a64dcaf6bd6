"""Readers and writers: fixed-width metadata, catalog CSV, daily files, deliveries."""
