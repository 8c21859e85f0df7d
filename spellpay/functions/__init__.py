"""Reusable column expressions: cell parsers, stay classification and payment arithmetic."""
