"""Writers: partitioned tables replaced per date, and workbooks."""
