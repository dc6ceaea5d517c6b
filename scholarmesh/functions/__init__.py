"""Column functions: name keys, name scores, identifier forms and small parsers."""
