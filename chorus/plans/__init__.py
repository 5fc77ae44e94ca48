"""Jobs: compositions of operators that read a table root and return (or write) results."""
