"""Clinic data warehouse jobs on Spark.

Validate and register typed patient and appointment entries, load the
operational tables into a star schema with repeatable upserts, audit keys and
references, and answer the clinic's operational and warehouse reports. Every
job is a DataFrame function planned by Catalyst; ``policlinica.jobs`` exposes
each one as a callable taking a session and a source directory.
"""

__version__ = "0.1.0"
