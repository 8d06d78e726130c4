"""babeltide: language tagging, corpus building and routed translation on Spark.

The package is organised by role:

* ``functions`` - ``Column`` expressions (text cleaning, character windows,
  words, sentences, label normalisation).  Everything compiles to native
  Spark expressions; no Python runs per row.
* ``sources`` - readers and writers (project tables, numbered text lines,
  CSV round trips).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (catalog,
  corpus pairing, features, detectors, submissions, translation, sketches).
* ``plans`` - end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming variants of the tagging jobs.
"""

__version__ = "0.1.0"
