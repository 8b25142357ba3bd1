"""Operators that prepare text for language-model training.

Each module holds one operator; :mod:`keelson.llm.queries` applies them to
the stored tables. Nothing outside this package imports it.
"""
