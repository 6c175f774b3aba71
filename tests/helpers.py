import math


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows(seq, places=6):
    return [tuple(norm(v, places) for v in r) for r in seq]


def multiset(seq, places=6):
    return sorted(rows(seq, places), key=repr)
