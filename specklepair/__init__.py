"""specklepair: decide at scale whether two grayscale noise images are the same kind.

DataFrame-in, DataFrame-out jobs on Spark: ingest ``.npy`` image files, compute
statistical, spectral and texture descriptors once per image, join them to pair
manifests, fit and apply tree ensembles and a logistic pair head with MLlib, score
pairs from convolutional embeddings averaged over flipped views, and compare
prediction sets.

Sub-packages:

* ``sources``   -- readers and writers (tables, CSV manifests, image files, submissions)
* ``functions`` -- column expressions and the NumPy kernels that run inside tasks
* ``operators`` -- per-image, per-pair and per-table operations
* ``plans``     -- end-to-end matcher, comparison and maintenance jobs
* ``streaming`` -- Structured Streaming jobs over arriving files and scores
"""

__version__ = "0.1.0"
