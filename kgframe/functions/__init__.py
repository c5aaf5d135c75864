"""Column-expression helpers: ids, trimming, language fallback, code tables, size-checked joins."""
