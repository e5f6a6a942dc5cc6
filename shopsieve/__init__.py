"""shopsieve: ingest, validate, cleanse and quarantine shop records with Spark.

Value operators live in ``shopsieve.functions`` (``Column -> Column``), table
operators in ``shopsieve.operators`` (``DataFrame -> DataFrame``), readers and
writers in ``shopsieve.sources``, end-to-end jobs in ``shopsieve.plans`` and
incremental jobs in ``shopsieve.streaming``.
"""

__version__ = "0.1.0"
