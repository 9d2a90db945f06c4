"""sensorwatch: outlier detection over sensor readings with Spark DataFrames.

The library turns raw topic records, landed readings tables and wide meter
exports into per-sensor statistics, scores every reading against the running
mean and population deviation of its sensor, and writes alert messages.  Every
operator is a plain ``DataFrame -> DataFrame`` function so that Catalyst plans
the whole job; the only Python-side step is the stateful streaming scorer.

Subpackages:

* ``functions`` -- column expressions (number grammar, UUID text, epoch ms, noise)
* ``plans``     -- reusable plan shapes for huge keys (bucketed prefix state)
* ``operators`` -- batch operators: detector, quality reports, sketches, meter data
* ``sources``   -- topic records, JSON wire format, CSV exports, sinks
* ``streaming`` -- Structured Streaming jobs: stateful scorer, counters, landing
* ``jobs``      -- ready-made jobs that read a folder of tables
"""

__version__ = "0.1.0"
