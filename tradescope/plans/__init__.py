"""Jobs: each builds one result DataFrame from validated facts."""
