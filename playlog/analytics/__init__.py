"""Reports on the star schema. Each job takes a SparkSession and the location of the tables."""
