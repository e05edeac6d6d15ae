"""Operators that turn a text corpus into language model training data. The rest of the library does not depend on them.

Each operator reads only its documented input columns, so extra columns cannot collide with its output.
Null text is treated as empty, texts are always processed in full, and empty input produces empty output.
"""
