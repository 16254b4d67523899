"""Writers: labelled CSV, dated folders, atomic and bucketed snapshot tables, JDBC tables."""
