"""Writers for tables, keyed sections, order CSV files, dated reports and versioned tables."""
