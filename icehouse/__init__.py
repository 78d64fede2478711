"""Operations analytics for an ice-bag plant back office, built on Spark.

The package turns the plant's stored tables (lots, shrinkage, clients,
products, quotations and their lines) and its raw input feeds (lot forms,
shrinkage requests, quotation requests, header changes, client
registrations) into dashboard figures, audit reports, documents and new
table versions.  Every query is a lazy DataFrame plan; nothing is collected
on the driver.

Layout:
  sources/    table readers with explicit schemas, dump loader, writers
  functions/  column expressions shared by the queries (pool, weight, shift,
              calendar ranges, text parsing, product normalisation)
  operators/  read-only queries (sales, stock, production, quotations,
              clients, audits, approximate figures, documents, models)
  plans/      write jobs that number, validate and admit incoming records
  streaming/  Structured Streaming versions of the write and stock jobs
"""

from icehouse.session import PLANT_ZONE, build_session, shared_dir

__all__ = ["PLANT_ZONE", "build_session", "shared_dir"]
