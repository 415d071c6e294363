"""Operators that prepare documents, pages and conversations for language-model training.

Each module holds one operator; ``words`` has the shared text hashing and
``rows`` the shared row handling. Nothing outside this package imports it.
"""
