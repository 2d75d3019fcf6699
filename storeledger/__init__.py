"""storeledger: Spark jobs for retail order, payment and inventory data.

The package turns landed storefront orders, the payments ledger, ERP
receivables, on-hand stock feeds, cost sheets and legacy shop exports into
exports, reconciliations, exception reports and change sets.  Every job is a
function from DataFrames (or a table folder) to a DataFrame, so the same code
runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming"]
