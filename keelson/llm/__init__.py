"""Preparing text for language-model training: languages, deduplication, personal data, tokens, packing, search.

Every module holds one operator. ``jobs`` applies them to whole tables; no other part of keelson
depends on this subpackage.
"""
