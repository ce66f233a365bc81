"""strand: batch and streaming text, record and graph analytics on Spark.

Every public function takes DataFrames (plus column names and parameters)
and returns DataFrames, so Catalyst sees one declarative plan from scan to
sink.  Paths are always passed in; nothing here names a data folder.

Sub-packages:

* ``sources``   -- parsers that turn raw lines into typed tables, with rejects
* ``sinks``     -- writers for text, CSV, JSON lines, sequence files, keyed tables
* ``functions`` -- reusable column expressions (tokens, strict integers, times)
* ``operators`` -- text, numeric, SQL, status-message and graph operators
* ``plans``     -- whole jobs over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
