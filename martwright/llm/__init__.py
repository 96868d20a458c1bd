"""Operators that prepare a text corpus for training language models.

Per-document operators are column functions, so the caller names the output column and avoids name
collisions. The rest of the library does not depend on this package.
"""
