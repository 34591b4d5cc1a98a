"""Readers for landed topic tables, text files and raw payloads."""
