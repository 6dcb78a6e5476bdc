"""cohortlens: popularity analytics for first-name birth counts on Apache Spark.

The library turns a fact table of ``(state, gender, year, name, count)`` rows
into per-name popularity statistics, leaderboards and lookup shards.  Every
step is a Spark DataFrame transformation, so the same code runs on a laptop
in ``local`` mode and on a cluster over very large inputs.

Packages:

* :mod:`cohortlens.sources`   -- reading staged tables, ZIP archives and text
  lines; validation of raw lines into facts.
* :mod:`cohortlens.functions` -- column expressions shared by the operators
  (shares, growth, generations, list rendering, string matching).
* :mod:`cohortlens.operators` -- per-name aggregates, time-series metrics,
  distributed dense ranks and the name-similarity join.
* :mod:`cohortlens.plans`     -- composed jobs: the per-name profile, the
  export/refresh jobs and one entry function per published query.
* :mod:`cohortlens.sinks`     -- versioned table publishing and shards.
* :mod:`cohortlens.streaming` -- Structured Streaming ingest and profiles.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
