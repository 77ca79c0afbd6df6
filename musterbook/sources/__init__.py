"""Sources and sinks: tables, landing files, the published sheet and relational databases."""
