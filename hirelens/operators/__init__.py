"""DataFrame operators shared by the plans: the prepare step, mergeable measures, joins, row rules and interval sweeps."""
