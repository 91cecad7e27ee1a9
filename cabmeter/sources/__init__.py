"""Readers for the record tables, raw trip files, topics and the zone lookup."""
