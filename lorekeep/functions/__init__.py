"""Column functions: level parsing, search tokens, search predicates and text formatting.

Each returns a ``Column`` built from Spark's own expressions, so it stays in the JVM and can be
used inside any select or filter.
"""
