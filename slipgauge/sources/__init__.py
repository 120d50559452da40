"""Reading the source tables from files, streams or a database, and publishing results."""
