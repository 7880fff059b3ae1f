"""Pricing and recurring-revenue analytics for a B2B subscription business, on Spark.

The package turns a deal ledger, a customer master, monthly usage metering, a CRM
change feed and a JSON pricing rulebook into price-experiment reads, an expansion
worklist, cohort retention, sliceable revenue measures and data-quality reports.

Layout:
    sources    typed readers, the rulebook, versioned table writes, CSV export
    functions  shared column expressions (contract liveness, money rounding, rules)
    operators  DataFrame-in, DataFrame-out building blocks
    plans      end-to-end jobs that read a table location and return a DataFrame
    streaming  Structured Streaming jobs over the change feed and usage metering
"""
