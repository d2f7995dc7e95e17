"""bazaarlens: marketplace analytics on Spark.

Functions from DataFrames to DataFrames that turn the raw extracts of a
two-country pet marketplace (users, pet profiles, listings, promotions, view
bookings, deals, partner discounts, a clickstream and moderation logs) into
funnels, segment and market comparisons, revenue figures, catalog quality
scores, duplicate detection, liquidity metrics, significance tests, bootstrap
intervals and data-quality audits.

Layout:
    sources/    declared schemas, table access, ingest with quarantine, loads, upserts
    functions/  column expressions shared by the operators (rounding, ratios, text)
    operators/  the analytics, one module per subject
    plans/      whole-study runs that write every result set
    streaming/  Structured Streaming versions of the clickstream and moderation jobs
    jobs        one function per named result, taking (spark, tables_dir)
"""

__version__ = "0.2.0"
