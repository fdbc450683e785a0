"""Jobs that chain operators to transform an input into tables in an output directory."""
