"""Query plans: KPI tables, serving SQL, exploratory cuts, utilization, quality, profiling, jobs, layouts and upserts."""
