"""hirelens: KPI tables, quality checks and serving queries for a vehicle-hire business, on Spark.

The library reads four raw inputs (rentals, vehicles, locations, users), prepares the rental fact once,
and builds every published KPI table, exploratory cut, quality report and top-k answer as a declarative
DataFrame plan, so Catalyst prunes, pushes down and picks join strategies, and adaptive execution sizes
the shuffles at run time.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
