"""Writers for published datasets, reports and incrementally updated tables."""
