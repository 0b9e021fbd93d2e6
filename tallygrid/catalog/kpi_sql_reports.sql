SELECT * FROM {{kpi_long_facts}}
