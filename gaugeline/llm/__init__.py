"""Corpus preparation for language models: extraction, filtering, mixing and training files.

Nothing else in the library imports this subpackage, and only it depends on ``tokenizers``.
"""
