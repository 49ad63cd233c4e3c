"""Comparison helpers shared by the tests."""

import datetime
import decimal
import math


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(r):
    # Exact fields first, floats rounded coarsely, so near-equal floats sort alike.
    exact = tuple((x is None, str(x)) for x in r if not isinstance(x, float))
    approx = tuple(round(x, 4) if isinstance(x, float) and not math.isnan(x) else str(x) for x in r if isinstance(x, float))
    return exact, approx


def rows_of(records):
    return sorted((tuple(_plain(v) for v in r) for r in records), key=_sort_key)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def same_rows(a, b, rel=1e-6):
    """Multiset equality of two row lists, floats compared with a relative tolerance."""
    ra, rb = rows_of(a), rows_of(b)
    if len(ra) != len(rb):
        return False
    return all(len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)) for x, y in zip(ra, rb))
