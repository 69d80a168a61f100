"""DataFrame -> DataFrame operators, each keyed by venue (or station, province)."""
