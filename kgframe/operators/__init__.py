"""DataFrame-in, DataFrame-out transformations: catalogues, statements, dictionaries, bitmaps,
class closure, lookups, sampling and profiles."""
