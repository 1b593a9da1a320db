"""Jobs: each public function takes a SparkSession and the folder of raw input tables."""
