"""Sessions, shared scratch space and file access: what every job needs around it."""
