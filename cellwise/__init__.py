"""cellwise: location, text and measurement analytics on Spark DataFrames.

The library answers three families of questions over large tables:

* radio coverage: which mobile radio technologies (GSM, UMTS, LTE) reach a
  set of locations, via a multi-resolution grid range join on the sphere;
* tower clustering: seeded k-means of cell towers, with exact nearest-centre
  assignment by broadcast (small k) or by a grid search (large k);
* text and measurements: word counts (total, running, streaming, sketched)
  and benchmark series (parsing, lower medians, platform comparisons).

Every operator takes and returns DataFrames or Columns, so Catalyst plans the
work and the data never passes whole through the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
