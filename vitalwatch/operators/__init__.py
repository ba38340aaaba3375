"""DataFrame -> DataFrame operators for windows, alerts and feed preparation."""
