"""Order-free comparison of DataFrames in tests."""


def rows(df, ndigits=6):
    """Sorted, rounded tuples of a DataFrame, for order-free comparison."""
    def norm(v):
        if isinstance(v, float):
            return round(v, ndigits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
