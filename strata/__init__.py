"""strata: layered (bronze / silver / gold) analytics on Spark DataFrames.

The package turns a raw relational extract into BI-ready tables:

* ``strata.sources``   - reading sources with declared schemas (Parquet, JDBC, text
  feeds) and the layered ``Lake`` that stores every published table.
* ``strata.functions`` - column expressions: strict text parsing, banding, shares,
  null-aware ordering keys.
* ``strata.operators`` - generic, lazy DataFrame operators: cleansing, deduplication,
  quality gates, audit stamps, star-schema modelling, category analytics, marts.
* ``strata.plans``     - the film-catalogue preset that composes the operators.
* ``strata.streaming`` - the silver table kept current from a streaming source.
* ``strata.jobs``      - runnable jobs, one function per published table or report,
  each taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
