"""flowlens: network-flow attack classification as Spark jobs.

The package loads and cleans flow records, profiles them, derives and scales
features, removes anomalous flows, splits and rebalances skewed classes, trains
tree and dense neural classifiers, scores networks trained elsewhere and returns
every evaluation report as a DataFrame.

Layout:

* ``sources``    -- readers and writers (flow tables, the column catalog, reports)
* ``functions``  -- column expressions (label parsing, numeric coercion, arrays, hashing)
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, profiling, sampling,
  transforms, outliers, metrics, models)
* ``plans``      -- the preparation presets and the named jobs over a table folder
* ``streaming``  -- Structured Streaming ingestion and running counts
"""

__version__ = "0.1.0"
