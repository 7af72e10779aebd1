"""metascope: Spark jobs over database catalogs and ETL repository metadata.

The library answers three families of questions with Spark DataFrames:

* DDL: rebuild ``CREATE TABLE`` text from an exported column catalog, report
  listed tables a schema lacks, compare schemas (``operators.ddl``).
* Search: find ETL step attributes that mention a table, exactly, by a LIKE
  pattern, fuzzily, or for a whole list of names at once (``operators.search``).
* Folders: place transformations in the repository's folder tree, with the
  classic six-level lookup or full paths of any depth, and audit the tree for
  cycles and broken links (``operators.hierarchy``).

``operators.usage`` links the two worlds (which transformations use which
catalog tables) and ``plans.jobs`` wires everything into runnable jobs that
read a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
