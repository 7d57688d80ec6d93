"""Writers: CSV export, JSON records and partitioned landings."""
