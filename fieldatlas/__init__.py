"""Field inventory of a BI semantic layer, built as Spark DataFrame jobs.

Listing and landed API responses go in; a validated, enriched inventory with
one row per project, model, explore and field comes out, alongside reports,
checks, spec drift, fetching and streaming jobs.  See the README for a tour.
"""
