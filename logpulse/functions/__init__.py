"""Built-in column expressions used by the operators: line parsing, log times, changelog text."""
