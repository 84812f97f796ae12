"""Jobs composed of operators: the four stages, end-to-end runs and incremental maintenance of stored tables."""
