"""Writers for exports, dumps, reports and keyed tables."""
