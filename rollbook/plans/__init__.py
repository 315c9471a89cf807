"""End-to-end batch jobs that combine sources, operators and sinks."""
