"""Dashboard queries and alerting for the gauges from a fleet of collectors."""
