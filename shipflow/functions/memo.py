"""Reuse of built Column expressions.

Building a large expression (a time parser, a routing rule) costs a round
trip to the JVM per node.  The same expression over the same inputs is
rebuilt by many steps of a job, so it is built once per process and reused;
a Column is an unresolved expression tree and can serve any DataFrame.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column


def _arg_key(a):
    if isinstance(a, Column):
        return ("col", str(a))
    if isinstance(a, (list, tuple)):
        return tuple(_arg_key(x) for x in a)
    return ("val", repr(a))


def cached_column(fn):
    """Memoize a Column factory on its arguments (Columns compared by their text)."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        key = (tuple(_arg_key(a) for a in args),
               tuple(sorted((k, _arg_key(v)) for k, v in kwargs.items())))
        if key not in cache:
            cache[key] = fn(*args, **kwargs)
        return cache[key]

    return wrapper
