import math

import numpy as np


def norm(v, digits: int = 9):
    """Comparable form of a value: floats to a fixed number of significant digits, arrays as tuples."""
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, np.integer):
        return int(v)
    return v


def as_multiset(rows, digits: int = 9):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)
