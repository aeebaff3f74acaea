"""DataFrame -> DataFrame operators.  Each takes column names as parameters
and is tied to no particular data set."""
