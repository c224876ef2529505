"""Jobs that write data: ingestion, history tracking, repair, aggregation and export."""
