"""DataFrame operators: series building, filters, reports, clustering, export."""
