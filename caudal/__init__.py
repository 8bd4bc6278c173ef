"""caudal: financial and customer analytics as Spark jobs.

Every job takes and returns DataFrames. The package is organised by layer:

* ``caudal.functions``  -- column expressions (number parsing, formatting, text, dates, vectors)
* ``caudal.operators``  -- reusable distributed operators (ordering, quantiles, sampling,
  statistics, k-means, density clustering, regression, neural training, retrieval, bandits)
* ``caudal.sources``    -- table readers with explicit schemas, workbook and PDF ingestion, sinks
* ``caudal.plans``      -- the business jobs, one module per domain
* ``caudal.streaming``  -- Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
