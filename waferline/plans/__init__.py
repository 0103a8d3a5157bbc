"""Jobs that read source data and maintain the tables in a namespace."""
