"""jobtide: job-advert analytics as Spark DataFrame jobs.

Raw observations of job adverts, collected from several portals, are
cleaned, keyed, merged, classified, deduplicated into a master table,
audited for completeness and summarised into daily series and top-N
panels.  Every job is a DataFrame transformation that Spark plans and
distributes; the package holds no storage engine or scheduler of its own.

Layout:

* ``functions`` -- Column expression builders (cleaning, time parsing,
  keys, field extraction, taxonomy rules).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``sources``   -- readers and writers of stored tables.
* ``plans``     -- whole jobs over a folder of stored tables.
* ``streaming`` -- Structured Streaming versions of the merge jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
