"""Output sinks: SQL warehouses, chat and write-back endpoints, and the enrichment log."""
