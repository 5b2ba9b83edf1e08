"""Preparing text corpora for language-model training: filtering, deduplication, mixing, sharding and tokenisation.

Every operator takes a DataFrame and returns one, works on whole texts and
whole tables, and keeps its intermediate tables in the session's shared
checkpoint folder, so a lost executor costs only its own tasks.
"""
