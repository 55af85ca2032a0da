"""DataFrame -> DataFrame operators of the licence check."""
