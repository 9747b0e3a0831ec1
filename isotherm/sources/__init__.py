"""Readers: archive lines, topics landed as tables, gzip station archives."""
