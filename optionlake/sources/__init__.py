"""Sources and sinks: landed tables, CSV bar files, stages, exports."""
