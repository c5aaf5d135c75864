"""Named jobs over an input folder, each taking (spark, folder), and the build jobs that write
serving tables."""
