"""wordloom: word statistics over large multilingual text collections, on Spark.

The library turns lines of text -- from a table with a text column, from a
table of stored files, or from a stream of arriving messages -- into content
words, and from those into frequency tables, top-k rankings, totals, reports
and corpus audits.  Every step is a DataFrame transformation, so Catalyst
plans it and the work runs distributed; nothing is collected to the driver.

Subpackages:

* ``functions`` -- column expressions: splitting, lower-casing, cleaning,
  decoding stored files into lines.
* ``sources``   -- readers for the input tables, stopword lists and files.
* ``operators`` -- reusable DataFrame operators: tokens, stopword removal,
  counting, ranking, summaries, reports, statistics, sketches, audits and
  language identification.
* ``plans``     -- the ready-made jobs, each a function ``(spark, root)``
  returning a DataFrame over the tables found in folder ``root``.
* ``streaming`` -- Structured Streaming jobs over arriving messages and
  arriving files.
"""

__version__ = "0.1.0"
