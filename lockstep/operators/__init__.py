"""DataFrame transformations that are independent of storage paths and can be chained with `DataFrame.transform`."""
