"""Sources and sinks: table folders, the landing area, delimited files, the warehouse and JDBC."""
