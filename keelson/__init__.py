"""keelson: DataFrame operators and Structured Streaming jobs for operational and market data.

The library is organised by layer:

* ``keelson.sources``   -- readers and writers for the landed tables and report exports.
* ``keelson.functions`` -- reusable Column expressions (text cleansing, JSON fields, binning, math).
* ``keelson.operators`` -- ``DataFrame -> DataFrame`` operators, one module per business area.
* ``keelson.plans``     -- end-to-end jobs that read a folder of tables and return a result.
* ``keelson.streaming`` -- Structured Streaming forms of the jobs that consume feeds.
"""

__all__ = ["session"]
