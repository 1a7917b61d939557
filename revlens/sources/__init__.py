"""Sources and sinks: typed table loads, workbook decoding and landing, JDBC writes."""
