"""kgframe: Spark jobs that turn a knowledge-graph entity dump into typed tables and answer
name, class, related-entity, property and subject-relation questions in bulk.

Layout:
    sources/    readers and writers (dump lines, parsed entities, text exports, JDBC)
    functions/  column-expression helpers shared by the jobs
    operators/  DataFrame-in, DataFrame-out transformations (catalogues, statements, bitmaps, lookups)
    plans/      named jobs over an input folder, and the build jobs that write tables
    streaming/  incremental ingest of dump lines with Structured Streaming
"""

__all__ = ["session", "schema"]
