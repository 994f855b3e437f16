"""eventide: behavioural analytics and tabular machine learning on Spark.

The package turns app event exports and nested web-session exports into
labelled training tables, profiles, splits and encodes tables, trains linear,
tree and network models as distributed Spark jobs, evaluates and explains them,
scores tables and request streams, and monitors served features for skew and
drift.

Subpackages:

* ``sources``   - readers, parsers and sinks (Parquet, text, CSV, JSON, images)
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``models``    - estimators: logistic, linear, boosted trees, networks, forests
* ``streaming`` - Structured Streaming jobs (ingest, scoring, windows)
* ``plans``     - end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
