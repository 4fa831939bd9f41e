"""carestar: a dimensional warehouse for clinical encounter data, built on Spark.

The library turns daily operational extracts (encounters, patients, providers,
billing, diagnosis and procedure links, code catalogs) into a star schema of
eight dimensions, an encounter fact, two many-to-many bridges and a monthly
summary. It keeps that model current with repeatable batch loads, checks its
integrity and reports on visit volume, diagnosis and procedure patterns,
readmissions and revenue. Every step is a DataFrame plan that Spark optimizes
and distributes; nothing passes whole through the Spark driver.

Subpackages:

* ``sources``   - declared source schemas, readers and table writers
* ``functions`` - column expressions shared by every stage
* ``operators`` - staging, dimensions, keys, timelines, fact, bridges, SCD, checks
* ``plans``     - reports, views, aggregates and whole-warehouse jobs
* ``streaming`` - the encounter feed kept current with Structured Streaming
"""

__version__ = "0.1.0"
