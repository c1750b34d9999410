"""Bank and macro reporting on Spark: from published workbooks to an audited star schema and its measures."""
