"""Condominium receivables and delinquency reporting on Apache Spark.

Start with :mod:`condoledger.plans.catalog` (one function per query over a
folder of tables) or :mod:`condoledger.plans.jobs` (report jobs that write
datasets under a run stamp).
"""
