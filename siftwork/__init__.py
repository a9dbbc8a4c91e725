"""siftwork: Spark jobs for text counting, ad bidding, market ticks and scraped pages.

The package is organised by role:

* ``functions`` - Column expressions (tokens, word normalisation, number parsing,
  URL encoding, JSON encoding).  They stay inside the JVM and whole-stage codegen.
* ``sources`` / ``sinks`` - readers and writers at the edges (text files, JSON
  lines, message topics, fetched pages, Hadoop SequenceFiles, keyed tables).
* ``operators`` - DataFrame-to-DataFrame building blocks of each job family.
* ``plans`` - the named jobs: each reads the tables of a data folder and returns
  the result DataFrame; most also have a command-line form that writes text.
* ``streaming`` - Structured Streaming versions of the tick and page jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
