"""lanewatch: lane-level traffic incident detection as composable Spark DataFrame jobs.

Modules are grouped by role:

* ``sources``   -- explicit-schema readers and overwrite-safe writers.
* ``functions`` -- column expressions (clock parsing, time bands, window arrays).
* ``operators`` -- DataFrame -> DataFrame building blocks (ordering, preparation,
  windowing, detection, metrics, drift adaptation, model jobs).
* ``plans``     -- end-to-end jobs that read tables, chain operators and write results.
* ``streaming`` -- Structured Streaming versions of the cleaning, calibration and
  verdict jobs.
* ``model``     -- the NumPy autoencoder kernel that model jobs run inside Spark tasks.
"""

__version__ = "0.1.0"
