"""Operators that prepare text corpora for training language models."""

from rollbook.shipping import register_module_by_value

register_module_by_value(__name__)
