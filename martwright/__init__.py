"""martwright: a Spark-native dimensional warehouse for marketplace order data.

The package turns raw marketplace extracts (orders, items, payments, reviews,
customers, sellers, products, categories and map points) into a keyed source
model, a star schema with type 2 customer history, two cubes and the report
queries of five dashboard pages, all as Spark DataFrame plans.

Layout:

- ``sources``: declared schemas, schema-enforcing readers and a versioned
  table store with all-or-nothing publishing.
- ``functions``: column expressions (calendar and clock parts, distances,
  text normal forms, money).
- ``operators``: generic warehouse operators (profiling, key checks, cleaning,
  dense surrogate keys, type 2 history, cubes, ranking, sketches, k-means).
- ``plans``: the marketplace model built from those operators, and one job
  function per published query.
- ``streaming``: Structured Streaming jobs that keep tables current as
  extracts arrive.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
