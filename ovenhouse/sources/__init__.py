"""Sources and sinks: landed raw tables, CSV landings and the layered table store."""
