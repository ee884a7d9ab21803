"""Operators for preparing language-model training data: deduplication,
personal-data detection, language and quality filters, tokenisation, search
and packing. Nothing outside this subpackage imports it."""
