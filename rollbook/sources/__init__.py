"""Readers for landed tables, control files, survey files and history folders."""
