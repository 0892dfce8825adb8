"""starstream: Spark-native jobs that turn raw files and event streams into tables.

Subpackages:

* ``functions``  - scalar column expressions (time, hashing, flags, JSON, base64)
* ``sources``    - file, table, topic and JDBC readers
* ``sinks``      - Parquet, catalog, CSV and JDBC writers and load modes
* ``operators``  - relational, keyed-load, ordered-scan and data-quality operators
* ``streaming``  - topic transport, change-feed decoding, stream joins, keyed state
* ``plans``      - the pipelines: music, serving, warehouse, bikeshare, traffic,
  risk and transit
"""

__version__ = "0.1.0"
