"""Operators that turn a raw text corpus into training data for language models.

No other part of the library imports this subpackage. All operators follow these conventions:

- Null text is treated as an empty string, and texts are never truncated.
- Each input row is a separate document, even with duplicate rows, duplicate ids or null ids.
- Operators read only the columns they name, so extra columns cannot collide with their internal ones.
- Empty input produces an empty result with the usual schema.
"""
