"""Jobs: bind a folder of input tables to the operators."""
