"""Table loading, file-selection rules and the raw export parser."""
