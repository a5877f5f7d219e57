"""Jobs that take paths, read the outputs of upstream jobs and write their own results."""
