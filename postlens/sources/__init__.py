"""Sources and sinks: stored search pages, post lines, landing Parquet and
catalog tables."""
