"""Operators over whole tables: the type contract, inferred types and reports."""
