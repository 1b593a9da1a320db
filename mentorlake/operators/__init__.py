"""DataFrame -> DataFrame building blocks of the warehouse and its analyses."""
