"""Readers and writers: CSV landing files, the payment topic, tables and sinks."""
