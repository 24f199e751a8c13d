"""Jobs that run operators against stored tables and publish the results."""
