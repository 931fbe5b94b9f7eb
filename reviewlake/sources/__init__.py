"""Readers and writers: project tables, raw landings and lake sinks."""
