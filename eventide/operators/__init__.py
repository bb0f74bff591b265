"""DataFrame -> DataFrame operators of the event-analytics pipeline."""
